"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest

from songtide.llm.queries import TOKENIZER_FILE
from songtide.sources.scratch import Scratch


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Return the path to the byte-level tokenizer used for sequence packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture
def only_native_plans(monkeypatch) -> None:
    """Fail if a saved DataFrame's physical plan uses Python, a cross join or an RDD scan."""
    original_save = Scratch.save

    def check_plan_and_save(scratch, df, name=None):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        banned_operators = (
            "Python",
            "Pandas",
            "Arrow",
            "Cartesian",
            "NestedLoop",
            "ExistingRDD",
        )
        assert not [operator for operator in banned_operators if operator in plan]
        return original_save(scratch, df, name)

    monkeypatch.setattr(Scratch, "save", check_plan_and_save)
