"""Refresh windows and comma-separated tenant lists."""

from __future__ import annotations

import datetime as dt

import pytest

from cloudtally.operators.periods import months_between
from cloudtally.operators.tenants import split_list

TODAY = dt.date(2025, 6, 10)


def test_months_between_days():
    assert months_between(dt.date(2024, 12, 20), dt.date(2025, 2, 1)) == ["202412", "202501", "202502"]


def test_split_list_keeps_text_untrimmed():
    # Made-up tenant ids.
    assert split_list("tenant-0, tenant-1,,tenant-0") == ["tenant-0", " tenant-1"]
    assert split_list("") == []
    assert split_list(None) == []
    assert split_list("a,a,a") == ["a"]
