"""Column expressions for license statuses, categories and totals."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from license_atlas.functions.text import contains_any
from license_atlas.profiles import LicenseCategory, StateProfile


def is_active() -> Column:
    """Check whether a Florida license is current (C) or on probation (P), and active (A)."""
    return F.expr("primary_status IN ('C', 'P') AND secondary_status = 'A'")


def update_status() -> Column:
    """Return the license status after an update: `removed`, `active` or `inactive`."""
    is_delete = F.col("change_kind") == "delete"
    return (
        F.when(is_delete, "removed").when(is_active(), "active").otherwise("inactive")
    )


def in_category(category: LicenseCategory, profile: StateProfile) -> Column:
    """Check whether a record belongs to the category. Treat a null result as false."""
    code_col = F.upper if profile.ignores_code_case else F.col
    conditions = []
    if category.subtype_is:
        conditions.append(code_col("license_subtype").isin(*category.subtype_is))
    if category.type_is:
        conditions.append(code_col("license_type").isin(*category.type_is))
    if category.type_contains:
        conditions.append(
            contains_any(code_col("license_type"), category.type_contains)
        )
    return reduce(operator.and_, conditions)


def category_flags(profile: StateProfile) -> list[Column]:
    """Return a 0/1 `is_<category>` column per category. The flags are not mutually exclusive."""
    return [
        F.when(in_category(category, profile), 1)
        .otherwise(0)
        .alias(f"is_{category.name}")
        for category in profile.categories
    ]


def first_category(profile: StateProfile) -> Column:
    """Return the name of the record's first matching category, or null."""
    return F.coalesce(
        *[
            F.when(in_category(category, profile), category.name)
            for category in profile.categories
        ]
    )


def total_licenses(profile: StateProfile) -> Column:
    """Sum the counts that the state includes in a location's total, treating nulls as 0."""
    count_columns = [
        category.count_column for category in profile.categories if category.in_total
    ]
    return F.expr(" + ".join(f"coalesce({name}, 0)" for name in count_columns))


def license_count_weight(profile: StateProfile) -> Column:
    """Return a record's contribution to its location's total: 1 per matching `in_total` category."""
    categories = [category for category in profile.categories if category.in_total]
    return sum(
        F.when(in_category(c, profile), 1).otherwise(0) for c in categories
    ).cast("long")
