"""Notice deduplication as a stateful stream.

The first delivery of each object version (bucket, object, generation) is
emitted and the version is remembered in the state store, so a redelivery
is dropped however late it arrives, also after a restart from the same
checkpoint. Within one micro-batch the delivery with the lowest
``arrival_seq`` wins, which makes the result independent of how the stream
is cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from changefeed.operators.notices import DEDUP_KEYS
from changefeed.session import ship_package

_SEEN = StructType([StructField("arrival_seq", LongType())])


def _first_delivery(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    best = None
    for chunk in chunks:
        if chunk.empty:
            continue
        row = chunk.loc[[chunk["arrival_seq"].idxmin()]]
        if best is None or row["arrival_seq"].iloc[0] < best["arrival_seq"].iloc[0]:
            best = row
    if best is None or state.exists:
        return
    state.update((int(best["arrival_seq"].iloc[0]),))
    yield best


def dedup_notice_stream(parsed: DataFrame, watermark_delay: str | None = None,
                        time_column: str = "publish_time") -> DataFrame:
    """Stream of first deliveries per object version.

    By default the seen-version state never expires, so a repeat is dropped
    however late it comes. With ``watermark_delay`` (e.g. ``"1 day"``) state
    is kept only that long behind the newest ``time_column`` seen, which
    bounds it; a repeat arriving later than that is emitted again. The parsed
    stream must then carry ``time_column`` (``parse_notices(keep=...)``).
    """
    if watermark_delay is not None:
        return parsed.withWatermark(time_column, watermark_delay).dropDuplicatesWithinWatermark(list(DEDUP_KEYS))
    ship_package(parsed.sparkSession)
    return parsed.groupBy(*DEDUP_KEYS).applyInPandasWithState(
        _first_delivery, parsed.schema, _SEEN, "append", GroupStateTimeout.NoTimeout)
