"""Inject a failure at a chosen point in a job to simulate a machine crash."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(owner, name):
    """Patch `owner.name` to raise instead of running, and assert that the block fails there."""
    error = RuntimeError("stopped on purpose")
    with patch.object(owner, name, side_effect=error), pytest.raises(
        Exception, match=str(error)
    ):
        yield


@contextmanager
def stopped_after(owner, name):
    """Patch method `owner.name` to raise after running, and assert that the block fails there."""
    original_method = getattr(owner, name)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("stopped on purpose")

    with patch.object(owner, name, call_then_raise), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
