"""Keyword routing of a category name to a handling department.

The departments page guesses a department from the category name: the first
rule whose keyword occurs in the lower-cased name wins; anything else goes to
City Services.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword rules in priority order: (department, keywords found in the lower-cased category name).
DEPARTMENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Public Works", ("light", "sidewalk", "utility")),
    ("Transportation", ("road", "pothole", "traffic", "lane")),
    ("Parks & Rec", ("park", "playground", "recreation")),
)
# Department for categories matching no rule (trash, garbage, sanitation, waste and the rest).
FALLBACK_DEPARTMENT = "City Services"

# Departments shown on the scorecard even when they have no reports.
SCORECARD_DEPARTMENTS = ("Public Works", "Transportation", "Parks & Rec", "City Services")


def infer_department(category_name: str | Column = "category_name",
                     rules: tuple[tuple[str, tuple[str, ...]], ...] = DEPARTMENT_RULES,
                     fallback: str = FALLBACK_DEPARTMENT) -> Column:
    """Department of the first rule with a keyword inside the lower-cased name."""
    c = F.col(category_name) if isinstance(category_name, str) else category_name
    lowered = F.lower(F.coalesce(c, F.lit("")))
    expr = None
    for department, keywords in rules:
        hit = None
        for word in keywords:
            cond = lowered.contains(word)
            hit = cond if hit is None else hit | cond
        expr = F.when(hit, department) if expr is None else expr.when(hit, department)
    return F.lit(fallback) if expr is None else expr.otherwise(fallback)
