"""Find leaked credentials, with a random forest that tells them from other long strings."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmine.plans.stage import materialize

#: Words that name a credential, and words that name an identifier, a sum or a card.
SECRET_WORDS = r"(?i)(token|secret|secret.?key|passw(or)?d|passwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
OTHER_WORDS = r"(?i)(commit|sha(1|256)?|md5|checksum|digest|uuid|guid|etag|card|iban|phone|order|invoice|build)"
#: What follows a name in code, settings and URL queries.
SIGN = r"[\"'`\])]{0,2}[ \t]{0,8}[=:]"
#: 16 or more characters of keys and hashes. ``=`` only pads the end, so a value starts right after
#: it; a credential's name before a sign is none.
LONG = rf"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{{16,}}+(?!(?<={SECRET_WORDS}){SIGN})(?:={{1,2}}+(?![\"'`]?[\w$]))?+"
#: The place right after a credential's name and a sign, within quotes or not.
NAMED = rf"(?<=[=:>\s\"'`])(?<=[=:]>?[ \t]{{0,8}}[\"'`]?)(?<={SECRET_WORDS}{SIGN}{{1,2}}>?[ \t]{{0,8}}[\"'`]?)"
#: What stands there, of any length: all up to the closing quote, else up to a blank or separator.
VALUE = (
    r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?<=`)[^`\r\n]++(?=`)"
    r"|[^\s\"'`\\,;&<>=:][^\s\"'`\\,;&<>]*(?<![.:)\]}]))"
)
CANDIDATE = f"{NAMED}{VALUE}|{LONG}"
AROUND = 40
COMMON_PARTS = ["the", "and", "ing", "ion", "ent", "key", "test", "user", "data", "http", "com", "www", "tion", "able", "info"]
FEATURES = [
    "length", "digits", "letters", "upper", "kinds", "changes", "distinct", "dictionary", "path", "url",
    "assigned", "quoted", "secret_word", "other_word", "word_before",
]


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate string: doc_id, start (code points, from 0), value, before, after.

    ``before`` and ``after`` are the characters around it, up to the next candidate on either
    side; one that a sign follows is the string's name and belongs to ``before``. Texts are
    searched whole; null and empty texts have no candidates.
    """
    # what lies between the matches gives both the neighbours and the positions
    found = docs.select(
        "doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), "text",
    ).where(F.size("values") > 0)
    found = found.select("doc_id", "values", F.split("text", CANDIDATE, -1).alias("parts"))

    def place(acc, i):
        start = acc["at"] + F.length(F.get("parts", i))
        value = F.get("values", i)
        name = F.when(F.get("parts", i).rlike("^" + SIGN), F.get("values", i - 1))
        before = F.concat(F.coalesce(name, F.lit("")), F.get("parts", i))
        row = F.struct(
            start.alias("start"), value.alias("value"), F.right(before, F.lit(AROUND)).alias("before"),
            F.left(F.get("parts", i + 1), F.lit(AROUND)).alias("after"),
        )
        return F.struct((start + F.length(value)).alias("at"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,value:string,before:string,after:string>>")
    rows = F.aggregate(F.sequence(F.lit(0), F.size("values") - 1), F.struct(F.lit(0).alias("at"), none.alias("rows")), place, lambda a: a["rows"])
    return found.select("doc_id", F.inline(rows))


def features(found: DataFrame) -> DataFrame:
    """Adds the numbers the forest sees: make of the string, path marks and neighbouring words."""
    v, before = F.col("value"), F.col("before")
    n = F.length(v).cast("double")
    share = lambda pattern: F.regexp_count(v, F.lit(pattern)) / n
    number = {
        "length": n,
        "digits": share("[0-9]"),
        "letters": share("[a-z]"),
        "upper": share("[A-Z]"),
        "kinds": F.array_size(F.array_distinct(F.split(F.regexp_replace(F.regexp_replace(F.regexp_replace(v, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A"), ""))),
        "changes": share("(?<=[0-9])[A-Za-z]|(?<=[a-z])[0-9A-Z]|(?<=[A-Z])[0-9]"),
        "distinct": F.array_size(F.array_distinct(F.split(F.lower(v), ""))) / n,
        "dictionary": share("(?i)" + "|".join(COMMON_PARTS)),
        "path": F.regexp_count(v, F.lit("/")) + before.rlike(r"[/\\.]$").cast("int"),
        "url": before.rlike(r"(?i)(https?://|www\.)\S*$").cast("int"),
        "assigned": before.rlike(r"[=:]\W{0,8}$").cast("int"),
        "quoted": (before.rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("int"),
        "secret_word": before.rlike(SECRET_WORDS).cast("int"),
        "other_word": before.rlike(OTHER_WORDS).cast("int"),
        "word_before": F.length(F.regexp_extract(before, r"(\w*)\W*$", 1)),
    }
    return found.withColumns({k: F.coalesce(x.cast("double"), F.lit(0.0)) for k, x in number.items()})


def surely_labelled(found: DataFrame) -> DataFrame:
    """Findings whose surroundings settle them: (value, before, after, label).

    A credential's name with ``=`` or ``:`` right before the string makes it a leak if it has a
    digit or stands in quotes, as a bare word there may be prose or code; digits only, or no such name near it and either no sign or the name of a sum or identifier, make
    it a false alarm. The rest has no label.
    """
    named = F.col("before").rlike(SECRET_WORDS + r"\W{0,8}[=:]\W{0,8}$")
    named &= F.col("value").rlike("[0-9]") | F.col("before").rlike("[\"'`]$")
    other = F.col("before").rlike(OTHER_WORDS + r"\W{0,8}[=:]\W{0,8}$") | ~F.col("before").rlike(r"[=:]\W{0,8}$")
    plain = F.col("value").rlike("^[0-9]+$") | (other & ~F.col("before").rlike(SECRET_WORDS))
    label = F.when(named, 1.0).when(plain, 0.0)
    return found.select("value", "before", "after", label.alias("label")).where("label is not null")


def train_forest(labelled: DataFrame, at_most: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 7) -> PipelineModel | None:
    """A forest fitted on ``at_most`` distinct findings of each label, those of the lowest hash.

    ``labelled`` has (value, before, after, label). None when no label of either kind is there.
    """
    rows = labelled.distinct().withColumn("_h", F.xxhash64("value", "before", "after"))
    parts = [rows.where(F.col("label") == x).orderBy("_h").limit(at_most) for x in (0.0, 1.0)]
    rows = features(parts[0].unionByName(parts[1])).select("label", *FEATURES)
    seen = {r["label"] for r in rows.select("label").distinct().collect()}
    if seen != {0.0, 1.0}:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", probabilityCol="_probability", predictionCol="_predicted",
        rawPredictionCol="_raw", numTrees=trees, maxDepth=depth, seed=seed,
    )
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate string with its score: doc_id, start, value, score, secret.

    ``labelled`` holds reviewed findings (value, before, after, label 1 for a leak); without it
    the findings that their surroundings settle serve. Where those show one kind only, a name of
    a credential before the string decides. ``secret`` is true from ``threshold`` on. Documents
    without candidates give no rows; repeated documents give repeated rows.
    """
    found = materialize(candidates(docs), "candidates")
    model = train_forest(surely_labelled(found) if labelled is None else labelled)
    seen = features(found)
    if model is None:
        seen = seen.withColumn("score", F.col("secret_word") * F.col("assigned"))
    else:
        seen = model.transform(seen).withColumn("score", vector_to_array("_probability")[1])
    return seen.select("doc_id", "start", "value", "score", (F.col("score") >= threshold).alias("secret"))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, mask: str = "[SECRET]") -> DataFrame:
    """The documents, every leaked credential in them replaced by ``mask``; none is dropped.

    All columns and repeated rows stay as they are; n_chars, if there, follows the new text.
    """
    # by content, as texts without a doc_id or with the same one have leaks of their own
    named = docs.withColumn("_text_id", F.xxhash64("doc_id", "text"))
    found = scan_secrets(named.select(F.col("_text_id").alias("doc_id"), "text"), labelled)
    leaks = found.where("secret").groupBy(F.col("doc_id").alias("_id"))
    leaks = leaks.agg(F.sort_array(F.collect_set("value"), asc=False).alias("_leaks"))
    out = named.join(leaks, F.col("_text_id") == F.col("_id"), "left")
    # a short one may be a common word, which is a credential only after its name
    there = lambda leak: F.concat(F.lit(NAMED + r"\Q"), F.replace(leak, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?!\w)"))
    literal = F.lit(mask.replace("\\", r"\\").replace("$", r"\$"))
    clean = F.aggregate("_leaks", F.col("text"), lambda text, leak: F.when(
        F.length(leak) < 16, F.regexp_replace(text, there(leak), literal)).otherwise(F.replace(text, leak, F.lit(mask))))
    out = out.withColumn("text", F.when(F.col("_leaks").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_leaks").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*docs.columns)


def leaked_secrets(spark, folder: str) -> DataFrame:
    """Scored candidate credentials of all documents."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
