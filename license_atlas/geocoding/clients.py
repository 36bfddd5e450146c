"""HTTP clients for the batch and single-address geocoders. Any `providers.Client` also works."""

import urllib.error
import urllib.parse
import urllib.request
import uuid
from dataclasses import dataclass, field


@dataclass(frozen=True)
class BatchUploadClient:
    """Uploads a CSV batch in the format expected by the US Census Bureau's batch geocoder."""

    url: str
    benchmark: str = "Public_AR_Current"

    def __call__(self, payload: str, time_limit_s: float) -> tuple[int, str]:
        boundary = uuid.uuid4().hex
        form_lines = [
            f"--{boundary}",
            'Content-Disposition: form-data; name="benchmark"',
            "",
            self.benchmark,
            f"--{boundary}",
            'Content-Disposition: form-data; name="addressFile"; filename="addresses.csv"',
            "Content-Type: text/csv",
            "",
            payload,
            f"--{boundary}--",
            "",
        ]
        headers = {"Content-Type": f"multipart/form-data; boundary={boundary}"}
        request = urllib.request.Request(
            self.url, "\r\n".join(form_lines).encode(), headers
        )
        return _fetch(request, time_limit_s)


@dataclass(frozen=True)
class AddressSearchClient:
    """Queries `<url>/<address>.json` for the best match in the United States."""

    url: str
    token: str = field(repr=False)

    def __call__(self, query: str, time_limit_s: float) -> tuple[int, str]:
        params = urllib.parse.urlencode(
            {"access_token": self.token, "country": "us", "limit": 1}
        )
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{query}.json?{params}"
        )
        status, body = _fetch(request, time_limit_s)
        # Redact the token: error pages may echo the URL, and responses are persisted.
        return status, body.replace(self.token, "[token]")


def _fetch(request: urllib.request.Request, time_limit_s: float) -> tuple[int, str]:
    try:
        response = urllib.request.urlopen(request, timeout=time_limit_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")
