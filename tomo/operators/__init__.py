"""Reusable distributed operators built from DataFrame operations."""

from tomo.operators.components import connected_components
from tomo.operators.constraints import Rule as ConstraintRule
from tomo.operators.constraints import check_constraints
from tomo.operators.ids import assign_ids
from tomo.operators.lookup import cluster_by_key, lookup_by_key

__all__ = [
    "ConstraintRule",
    "assign_ids",
    "check_constraints",
    "cluster_by_key",
    "connected_components",
    "lookup_by_key",
]
