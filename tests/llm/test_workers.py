"""Test caching across tasks in a Python worker."""

from __future__ import annotations

import time

from pitboard.llm import workers


def test_cached_value_is_evicted_after_idle_timeout(monkeypatch):
    get_cached = workers.kept_while_used(lambda definition: object())
    initial_value = get_cached("vocabulary")
    monkeypatch.setattr(workers, "IDLE_SECONDS", 0)
    assert get_cached("vocabulary") is initial_value
    time.sleep(1)
    assert get_cached("vocabulary") is not initial_value
