"""Language identification by compression.

Each language has a raw Zstandard dictionary of texts in it. A text is encoded
with every dictionary, and the one that makes it smallest tells the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reviewlens.llm.tables import class_sample

#: Left out before encoding: marks and digits, which say nothing of the language.
NOISE = re.compile(r"[^\w\s]+|[\d_]+")
#: Bytes encoded together, so that dictionaries also count in the middle of a long text.
PIECE = 2048
#: The language of texts without a letter.
UNKNOWN = "und"


def plain(text: str) -> bytes:
    return NOISE.sub("", text.lower()).encode("utf-8", "replace")


def train_dictionaries(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", texts: int = 256) -> dict[str, bytes]:
    """Dictionary content for each language, from a bounded sample of labelled texts.

    At most ``texts`` different texts of each language are used, each of them whole. Rows without text or
    language are left out.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("class"), F.xxhash64(text_col).alias("hash"))
    chosen = class_sample(rows, "class", "hash", texts)
    sample = (rows.join(F.broadcast(chosen), ["class", "hash"])
              .select("class", "hash", "text").distinct().collect())
    found: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda row: (row["class"], row["hash"], row["text"])):
        found.setdefault(row["class"], []).append(row["text"])
    return {lang: plain("\n".join(rows)) for lang, rows in found.items()}


class Sizes:
    """Encoded size of a text with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int) -> None:
        import zstandard

        def encoder(content: bytes) -> zstandard.ZstdCompressor:
            own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=level)
            return zstandard.ZstdCompressor(level=level, dict_data=own, write_content_size=False)

        self.encoders = {lang: encoder(content) for lang, content in sorted(dictionaries.items())}

    def best(self, text: str) -> tuple[str, float]:
        """The language with the smallest size, and by what share it is below the next one's."""
        data = plain(text)
        pieces = [data[at:at + PIECE] for at in range(0, len(data), PIECE)]
        sizes = sorted((sum(len(encoder.compress(piece)) for piece in pieces), lang) for lang, encoder in self.encoders.items())
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], *, keep: list[str] | None = None, text_col: str = "text",
                      least_margin: float = 0.005, level: int = 9) -> DataFrame:
    """Language of every row of ``docs``.

    Returns the columns ``keep`` (all if None) in a struct ``row``, ``lang_pred``, ``score`` (by what
    share the best encoding is smaller than the next, 0 to 1) and ``accepted``: whether that margin
    reaches ``least_margin``. Null texts and texts without a letter are "und" with score 0, not
    accepted. On equal sizes the first language by name wins, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = Sizes(shared.value, level)
        for batch in batches:
            texts = batch.column(1) if keep is not None else batch.column(0).field(text_col)
            found = [sizes.best(text) if text and sizes.encoders and any(map(str.isalpha, text)) else (UNKNOWN, 0.0)
                     for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row")) if keep is None else docs.select(F.struct(*keep).alias("row"), text_col)
    schema = StructType([rows.schema[0], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(run, schema).withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_margin))
