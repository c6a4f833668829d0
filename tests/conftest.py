"""Shared fixtures: one local session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-row copy) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from seqtide.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # a test-only work folder; on a cluster the session names a shared one
    work = tempfile.mkdtemp(prefix="seqtide-test-")
    s = local_session(cores=8, shuffle_partitions=8, app_name="seqtide-tests", checkpoint_dir=work)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append("nan" if math.isnan(v) else round(v, 3))
        else:
            out.append(v)
    return repr(out)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected, columns) -> bool:
    """Multiset equality of rows, floats compared with a relative tolerance of 1e-9."""
    g = sorted((tuple(_plain(r[c]) for c in columns) for r in got), key=_sort_key)
    e = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    return len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e))
