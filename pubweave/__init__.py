"""Merge publication exports into one list and find the papers with a local corresponding author."""

from pubweave.plans.merge.stages import Merge
from pubweave.rules import DEFAULT_RULES, Institution, MergeRules, TypeRule
from pubweave.session import build_session

__all__ = [
    "DEFAULT_RULES",
    "Institution",
    "Merge",
    "MergeRules",
    "TypeRule",
    "build_session",
]
