"""Fault injection helpers that simulate a node failure at a chosen step of a job."""

from __future__ import annotations

from collections.abc import Callable
from unittest import mock


class InjectedFailure(Exception):
    pass


def inject_failure(
    target_class: type,
    method_name: str,
    should_fail: Callable[[object], bool] = lambda instance: True,
):
    """Return a patch context in which the method raises `InjectedFailure` on matching instances."""
    original = getattr(target_class, method_name)

    def wrapper(instance, *args, **kwargs):
        if should_fail(instance):
            raise InjectedFailure
        return original(instance, *args, **kwargs)

    return mock.patch.object(target_class, method_name, wrapper)


def match_table_name(name: str) -> Callable[[object], bool]:
    return lambda store: store.path.removesuffix(".parquet").endswith(f"/{name}")
