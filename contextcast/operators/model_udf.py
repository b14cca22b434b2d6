"""Call any fit/predict model from a query, loaded once per task.

``model_udf(load_fn, features)`` returns an iterator pandas UDF: each Python
worker calls ``load_fn()`` once for the partition it scores, then feeds the
model Arrow batches as pandas DataFrames with the named feature columns. The
model's ``predict`` must score each row on its own (a row's prediction may not
depend on the other rows of its batch), so results do not depend on
partitioning or batch size.
"""

from typing import Callable, Iterator, Tuple

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contextcast.session import ship_package


def model_udf(load_fn: Callable, features, return_type=T.DoubleType()):
    names = list(features)

    def score(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        model = load_fn()
        for cols in batches:
            frame = pd.DataFrame({n: c for n, c in zip(names, cols)})
            out = np.asarray(model.predict(frame), dtype=np.float64)
            values = pd.array(out, dtype="Float64")
            values[np.isnan(out)] = pd.NA
            yield pd.Series(values)

    ship_package()
    return F.pandas_udf(score, return_type)


class FramePredictor:
    """Adapts a ``KernelModel`` to the DataFrame-in, array-out ``predict`` form;
    rows with a null, NaN, infinite or negative feature predict NaN (null)."""

    def __init__(self, model):
        self.model = model

    def predict(self, frame: pd.DataFrame) -> np.ndarray:
        from contextcast.operators.kernel import valid_matrix

        Q, ok = valid_matrix([frame[c] for c in self.model.features])
        out = np.full(len(frame), np.nan)
        if ok.any():
            out[ok] = self.model.predict(Q[ok])
        return out
