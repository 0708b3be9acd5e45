"""Model hyperparameters, with untuned defaults, and the parameter grids that the jobs search."""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple, TypeVar


class Penalty(NamedTuple):
    """Elastic-net regularization strength and mixing parameter, from ridge (0) to lasso (1)."""

    reg_param: float = 0.0
    elastic_net: float = 0.0


class ForestSetting(NamedTuple):
    """Random forest hyperparameters: tree depth, tree count and bins per numeric feature."""

    max_depth: int = 5
    n_trees: int = 20
    max_bins: int = 32


class BoostingSetting(NamedTuple):
    """Gradient-boosted tree hyperparameters: tree depth and number of boosting rounds."""

    max_depth: int = 5
    n_rounds: int = 20


Setting = TypeVar("Setting", Penalty, ForestSetting, BoostingSetting)


def build_param_grid(
    setting_cls: Callable[..., Setting], **params: Sequence
) -> tuple[Setting, ...]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return tuple(
        setting_cls(**dict(zip(params, combination)))
        for combination in product(*params.values())
    )


# Parameter grids for each geographic level's job. Ties in error go to the earlier grid point.
STATE_GRID = build_param_grid(
    Penalty,
    reg_param=(0.001, 0.01, 0.1, 0.3, 0.5),
    elastic_net=(0.0, 0.25, 0.5, 0.75, 1.0),
)
COUNTY_GRID = build_param_grid(ForestSetting, max_depth=(4, 6, 8), n_trees=(30, 50, 70))
ZIP_GRIDS = {
    "simple": build_param_grid(ForestSetting, max_depth=(2, 3), max_bins=(5, 10)),
    "extended": build_param_grid(ForestSetting, max_depth=(3, 5), max_bins=(10, 15)),
}
NEIGHBORHOOD_GRIDS = {
    "simple": build_param_grid(BoostingSetting, max_depth=(3, 5), n_rounds=(5, 10)),
    "extended": build_param_grid(BoostingSetting, max_depth=(5, 7), n_rounds=(10, 20)),
}
