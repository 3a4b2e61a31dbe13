"""Tests that a Python worker releases unused Arrow memory after processing a batch."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

from larder.llm.batches import map_slices


def test_releases_unused_memory_before_task_and_after_each_batch(monkeypatch):
    calls = []
    batch = pa.record_batch({"text": ["some words"]})
    mock_pool = SimpleNamespace(release_unused=lambda: calls.append("release"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    mock_df = SimpleNamespace(
        mapInArrow=lambda func, _: list(func(iter([batch, batch])))
    )

    map_slices(mock_df, lambda: lambda _: calls.append("work"), "text string")

    assert calls == ["release", "work", "release", "work", "release"]
