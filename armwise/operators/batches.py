"""Models applied to whole batches of rows, as numpy matrices."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_batches(rows: DataFrame, features: Sequence[str], keep: Sequence[str],
               run: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str, carry: bool = True) -> DataFrame:
    """Apply `run(kept columns, feature matrix)` to batches of rows.

    `schema` names the columns that it adds to the kept ones, or all that it returns if it doesn't `carry` those.
    """
    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep if carry)

    def each(batches):
        for pdf in batches:
            if len(pdf):
                yield run(pdf[list(keep)], np.stack(pdf["_x"].to_numpy()).astype(float))

    made = rows.select(*keep, F.array(*[F.col(c).cast("double") for c in features]).alias("_x"))
    return made.mapInPandas(each, kinds + schema)


def attribution_rows(kept: pd.DataFrame, features: Sequence[str], x: np.ndarray, phi: np.ndarray) -> pd.DataFrame:
    """One row per row and feature, with its value and attribution."""
    out = kept.loc[kept.index.repeat(len(features))].reset_index(drop=True)
    return out.assign(feature=np.tile(np.array(list(features)), len(x)), value=x.ravel(), shap=phi.ravel())
