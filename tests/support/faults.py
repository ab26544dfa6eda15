"""Fault injection helpers that simulate job failures and executor loss for recovery tests."""

from contextlib import contextmanager

import pytest

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as happens when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def inject_failure_before(owner, name: str, when=lambda *args: True):
    """Patch ``owner.name`` to raise before any call matching ``when``, and expect the block to fail."""
    original = getattr(owner, name)

    def fail_before_call(*args, **kwargs):
        if when(*args):
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    return _expect_injected_failure(owner, name, fail_before_call)


def inject_failure_after(owner, name: str):
    """Patch ``owner.name`` to raise after its first call completes, and expect the block to fail."""
    original = getattr(owner, name)

    def fail_after_call(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    return _expect_injected_failure(owner, name, fail_after_call)


@contextmanager
def _expect_injected_failure(owner, name, replacement):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, replacement)
        yield
