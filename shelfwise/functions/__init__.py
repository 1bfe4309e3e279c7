"""Column-level helpers shared by the operators."""

from shelfwise.functions.exact import (
    days_on_hand_class,
    mean,
    ratio,
    round_to_int,
    velocity_class,
)

__all__ = ["days_on_hand_class", "mean", "ratio", "round_to_int", "velocity_class"]
