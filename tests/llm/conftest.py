from __future__ import annotations

from collections.abc import Iterator

import pytest

from forecourt.llm.support.parcels import BUCKET_RECORDS_SETTING
from forecourt.session import temporary_conf


@pytest.fixture
def small_buckets(spark) -> Iterator[None]:
    """Lower the bucket size so that even a small corpus spans many buckets, blocks and shards."""
    with temporary_conf(spark, {BUCKET_RECORDS_SETTING: "500"}):
        yield
