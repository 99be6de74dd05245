"""Column expressions shared by the operators."""

from .binning import band_label, bin_edges, equal_width_bin
from .hashing import unit_hash
from .nulls import finite, is_floating, missing, nan_to_null, present
from .pvalues import f_upper_p, t_quantile, t_two_sided_p

__all__ = [
    "band_label",
    "bin_edges",
    "equal_width_bin",
    "f_upper_p",
    "finite",
    "is_floating",
    "missing",
    "nan_to_null",
    "present",
    "t_quantile",
    "t_two_sided_p",
    "unit_hash",
]
