"""Python stages over pandas frames in which whole numbers stay exact."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_frames(df: DataFrame, each: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: StructType) -> DataFrame:
    """df.mapInPandas(each, schema), but a column of whole numbers that also holds nulls arrives as
    objects, not as floating-point numbers, which would round large ids and so merge documents."""
    wanted = to_arrow_schema(schema)

    def batches(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {f.name: f for f in wanted}

        def frames() -> Iterator[pd.DataFrame]:
            for batch in arriving:
                # Columns that pass through keep the type in which they came.
                types.update({f.name: f for f in batch.schema if f.name in types and type(f.type) is type(types[f.name].type)})
                yield batch.to_pandas(integer_object_nulls=True)

        for frame in each(frames()):
            yield pa.RecordBatch.from_pandas(frame, pa.schema([types[name] for name in wanted.names]), preserve_index=False)

    return df.mapInArrow(batches, schema)
