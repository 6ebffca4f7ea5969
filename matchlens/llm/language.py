"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.llm.texts import small_batches, text_udf

UNDETERMINED = "und"
DIMENSIONS = 512

# Letters fall into 31 classes: a to z, and five shared by all other letters.
# Class 0 stands for everything between words.
CLASSES = 32


class Profiles:
    """Turns texts into unit vectors.

    Every letter class has a random vector of +1 and -1.  A run of three
    letters binds their vectors, each permuted by its place, by
    multiplication; a text bundles all its runs by addition.
    """

    def __init__(self):
        letters = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (CLASSES, DIMENSIONS))
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        self.runs = (first[:, None, None] * second[None, :, None] * letters[None, None, :]).reshape(-1, DIMENSIONS)
        self.classes = np.zeros(0x110000, np.int32)
        for point in range(0x110000):
            if (letter := chr(point)).isalpha():
                low = ord(letter.lower()[0])
                self.classes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 5

    def __call__(self, text: bytes) -> np.ndarray | None:
        """None if the text has no letter."""
        points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        found = np.concatenate([[0], self.classes[points], [0]])
        found = found[np.concatenate([[True], (found[1:] > 0) | (found[:-1] > 0)])]
        if len(found) < 3:
            return None
        counts = np.bincount((found[:-2] * CLASSES + found[1:-1]) * CLASSES + found[2:])
        present = np.flatnonzero(counts)
        vector = counts[present].astype(np.float32) @ self.runs[present]
        return vector / max(float(np.linalg.norm(vector)), 1e-9)


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The bundled profile of each language over all labelled texts.

    Rows with a null text or language, or without letters, teach nothing.
    Tasks add up their own texts; what reaches the driver is one vector of
    ``DIMENSIONS`` numbers per language.
    """
    small_batches(labelled.sparkSession)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profile, total = Profiles(), {}
        for batch in batches:
            for value, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (vector := profile(value.encode())) is not None:
                    total[name] = total.get(name, 0) + vector.astype(np.float64)
        for name, vector in total.items():
            yield pa.record_batch(
                {"lang": pa.array([name] * DIMENSIONS, pa.string()), "place": np.arange(DIMENSIONS, dtype=np.int32), "value": vector}
            )

    rows = (
        labelled.select(F.col(text).cast("string"), F.col(lang).cast("string"))
        .dropna()
        .mapInArrow(sums, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    found = {row.lang: np.zeros(DIMENSIONS) for row in rows}
    for row in rows:
        found[row.lang][row.place] = row.value
    return {name: vector / max(float(np.linalg.norm(vector)), 1e-9) for name, vector in sorted(found.items())}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Each row with ``lang_pred``, the nearest prototype's language, and ``score``, their cosine.

    A text that is null or has no letter, or any text when there are no
    prototypes, is ``und`` with score 0.  Of equally near languages the
    first by name wins.  Columns of those names are replaced.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names])

    def make():
        profile = Profiles()

        def work(block: list[bytes]) -> list[dict]:
            found = []
            for value in block:
                vector = profile(value) if names else None
                if vector is None:
                    found.append({"lang": UNDETERMINED, "score": 0.0})
                    continue
                near = matrix @ vector
                best = int(near.argmax())
                found.append({"lang": names[best], "score": min(1.0, max(0.0, float(near[best])))})
            return found

        return work

    small_batches(docs.sparkSession)
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    found = docs.withColumn("_found", text_udf(make, kind)(F.col(text)))
    return found.withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")
