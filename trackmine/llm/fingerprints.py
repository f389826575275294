"""Document fingerprints: all shingle hashes below a fixed threshold, comparable across lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
#: One shingle in so many is kept, whatever the length of the text.
SCALE = 4


def add_sketch(docs: DataFrame, text: str = "text", name: str = "sketch", words: int = SHINGLE_WORDS, scale: int = SCALE) -> DataFrame:
    """Adds the sorted distinct shingle hashes below 2^63 / ``scale``, and always the smallest.

    Since the threshold is the same for all texts, the share of one sketch found in another
    estimates containment even between texts of very unequal length, and the hashes below the
    threshold in the sketch of a union are those of the sketches. Only a short text may have
    none; its smallest hash then tells it from other short texts. Equal texts have equal sketches. A text of fewer than
    ``words`` words is one shingle; a null or empty text, or one of white space, has an empty
    sketch. A column called ``name`` is replaced.
    """
    tokens = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), lambda w: w != "")
    out = docs.withColumn("_w", F.transform(tokens, lambda w: F.xxhash64(w)))
    positive = (1 << 63) - 1
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_w") - words),
        lambda i: F.xxhash64(*[F.get("_w", i + k) for k in range(words)]).bitwiseAND(positive),
    )
    short = F.array(F.xxhash64("_w").bitwiseAND(positive))
    out = out.withColumn("_w", F.when(F.size("_w") >= words, runs).when(F.size("_w") > 0, short).otherwise(F.array().cast("array<bigint>")))
    low = F.filter("_w", lambda h: h < (1 << 63) // scale)
    least = F.when(F.size("_w") > 0, F.array(F.array_min("_w"))).otherwise(F.col("_w"))
    return out.withColumn(name, F.array_sort(F.array_union(low, least))).drop("_w")


def sketch_text(sketch) -> F.Column:
    """A sketch as text: its hashes in hexadecimal, joined by spaces."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")


def containment(a, b) -> F.Column:
    """Estimated share of the smaller document's shingles that the other holds, 0 to 1.

    Two empty documents are alike (1); an empty one is unlike any other (0).
    """
    least = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / least
    return F.when(least > 0, shared).when(F.size(a) == F.size(b), F.lit(1.0)).otherwise(F.lit(0.0))
