"""Test the hyperparameters and search budgets that queries request, captured just before fitting starts."""

from __future__ import annotations

import math

import pytest

from holdfast.cli import build_parser

BOOSTING_PARAMS = {"trees": 100, "learning_rate": 0.1}
SUBSAMPLED_BOOSTING_PARAMS = {
    **BOOSTING_PARAMS,
    "max_depth": 5,
    "subsample": 0.8,
    "feature_share": 0.8,
    "second_order": True,
}


class CallIntercepted(Exception):
    """Raised to abort a query and capture the arguments of the intercepted call."""


def test_train_command_parses_defaults_and_overrides():
    command = "train in data models reports".split()
    option_names = ("trials", "time_limit", "test_share", "forest_depth")
    override_args = (
        "--trials 5 --time-limit inf --test-share 0.1 --forest-depth 20".split()
    )
    defaults, overridden = (
        vars(build_parser().parse_args(args))
        for args in (command, command + override_args)
    )
    assert [defaults[name] for name in option_names] == [50, 600, 0.2, None]
    assert [overridden[name] for name in option_names] == [5, math.inf, 0.1, 20]
