"""Secrets in texts: candidates by their characters, false positives removed by a random forest.

All steps are DataFrame functions. The forest sees a candidate's length, its
changes between kinds of characters, how much of it dictionary words cover,
whether it is part of a path or address, and its neighbouring words.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.groups import free_name
from paceline.session import cut_lineage

LEAST_LENGTH = 16
DICTIONARY_WORDS = 2000
# Labelled findings that the forest is trained on, about.
TRAINING_FINDINGS = 20_000
TREES, DEPTH, SEED = 30, 6, 17
# Names that credentials are assigned to.
CREDENTIAL_NAMES = r"(pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|auth|credential|bearer|private[_-]?key)"
# Published formats: cloud access key ids, code-host tokens, chat tokens, payment keys, web API keys.
KNOWN_FORMATS = (
    r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|[sr]k_live_[0-9A-Za-z]{24,}"
    r"|AIza[0-9A-Za-z_-]{35})$"
)
# A credential's name as its value is assigned to it, the value (no call or template), and the password of an address.
_ASSIGNED_NAME = (
    r"(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|credential|private[_-]?key|(?<![a-z])(?:pass|auth|bearer))"
    r"(?:[_-]\w*+)?[\"']?\s*"
)
_VALUE = r"""\s*[\"']?(?!=|//)([^\s"'&;,<>(){}]++)(?![({])"""
_LOGIN = r"://[^\s/?#:@]*+:([^\s/?#]+)@"
FEATURES = ["length", "transitions", "digits", "coverage", "in_path", "in_address", "named", "assigned"]


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS, text_column: str = "text") -> list[str]:
    """The words of 3 to 8 ASCII letters that most documents hold, ``size`` of them at most."""
    letters = F.array_distinct(F.split(F.lower(docs[text_column]), r"[^a-z]+"))
    words = docs.select(F.explode(F.filter(letters, lambda w: F.length(w).between(3, 8))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return [r["word"] for r in top.collect()]


def find_candidates(docs: DataFrame, dictionary: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every string that may be a secret, with its features.

    These are runs of at least 16 key characters that hold a digit or a capital
    after a small letter, and of any length the passwords in addresses
    (``scheme://user:password@host``) and the values assigned to a credential's
    name; after a colon, as in prose, only values with such a digit or capital.
    Columns: doc, word_no (place among the words between white space),
    candidate, given (2 for an address's password, 1 for a value assigned to a
    credential's name, else 0), and FEATURES.
    """
    split = docs.select(docs[id_column].alias("doc"), F.split(docs[text_column], r"\s+").alias("words"))
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    mixed = lambda w: w.rlike("[0-9]|[a-z][A-Z]")
    signed = lambda w, i: w.contains("=") | w.contains(":") | near(i - 1).endswith("=") | near(i - 1).endswith(":")
    likely = lambda w, i: (F.length(w) >= LEAST_LENGTH) & mixed(w) | signed(w, i) & (
        w.rlike(_LOGIN) | F.concat_ws(" ", near(i - 2), near(i - 1), w).rlike(_ASSIGNED_NAME + "[=:]")
    )
    marked = F.filter(
        F.transform("words", lambda w, i: F.when(
            likely(w, i), F.struct(i.alias("word_no"), w.alias("word"), F.concat_ws(" ", near(i - 2), near(i - 1)).alias("before"))
        )),
        lambda x: x.isNotNull(),
    )
    # The name before the word, if the word holds its value.
    named_word = F.concat_ws(" ", F.regexp_extract("before", _ASSIGNED_NAME + r"[=:]?\s*$", 0), "word")
    values = lambda sign: F.transform(
        F.regexp_extract_all(named_word, F.lit(_ASSIGNED_NAME + sign + _VALUE), F.lit(1)), lambda v: F.regexp_replace(v, "[.]+$", "")
    )
    tagged = lambda strings, given: F.transform(strings, lambda s: F.struct(s.alias("candidate"), F.lit(given).alias("given")))
    within = lambda run, value: value.contains(F.regexp_replace(run, "[.]+$", ""))
    found = (
        split.select("doc", F.explode(marked).alias("at")).select("doc", "at.*")
        .withColumn("logins", F.array_distinct(F.regexp_extract_all("word", F.lit(_LOGIN), F.lit(1))))
        .withColumn("values", F.filter(F.array_union(values("="), F.filter(values(":"), mixed)), lambda v: F.length(v) > 0))
        .withColumn("values", F.array_except("values", "logins"))
        .withColumn("runs", F.array_distinct(F.regexp_extract_all("word", F.lit(f"[A-Za-z0-9+/_.-]{{{LEAST_LENGTH},}}"), F.lit(0))))
        .withColumn("runs", F.filter("runs", lambda r: mixed(r) & ~F.exists(F.concat("logins", "values"), lambda v: within(r, v))))
        .select("doc", "word_no", "word", "before", F.explode(F.concat(tagged("logins", 2), tagged("values", 1), tagged("runs", 0))).alias("at"))
        .select("doc", "word_no", "word", "before", "at.*")
    )
    is_given = F.col("given") > 0
    length = F.length("candidate").cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    parts = F.filter(F.split(F.lower("candidate"), "[^a-z]+"), lambda p: p.isin(dictionary) if dictionary else F.lit(False))
    context = F.lower(F.concat_ws(" ", "before", F.expr("substring(word, 1, locate(candidate, word) - 1)")))
    return found.select(
        "doc", "word_no", "candidate", "given",
        length.alias("length"),
        ((F.length(kinds) - 1) / length).alias("transitions"),
        (F.length(F.regexp_replace("candidate", "[^0-9]", "")) / length).alias("digits"),
        (F.aggregate(parts, F.lit(0), lambda n, p: n + F.length(p)) / length).alias("coverage"),
        F.col("candidate").rlike("/.*/|[.][a-z]{2,4}$").cast("double").alias("in_path"),
        (F.col("word").rlike("@|://") & ~is_given).cast("double").alias("in_address"),
        (context.rlike(CREDENTIAL_NAMES) | is_given).cast("double").alias("named"),
        (context.rlike("[=:]\\s*[\"']?$") | is_given).cast("double").alias("assigned"),
    )


def known_label() -> Column:
    """1 (secret) or 0 for candidates whose nature is plain, else null.

    Secrets: a published key format, the password in an address, or letters and
    digits assigned to a credential's name, also as a parameter of an address.
    Others: other parts of addresses, plain numbers, and names made of dictionary words.
    """
    assigned = (F.col("named") == 1) & (F.col("assigned") == 1) & F.col("digits").between(0.05, 0.95)
    # A password can be a word and some digits; a name of several parts is one of the text's own.
    password = (F.col("given") > 0) & (F.col("digits") > 0) & ~F.col("candidate").rlike("[._/-]")
    name = (F.col("coverage") >= 0.5) & ~password
    plain = (F.col("in_address") == 1) | (F.col("digits") == 1) | name | F.col("candidate").rlike(r"^[0-9.+/-]+$")
    return F.when(F.col("candidate").rlike(KNOWN_FORMATS) | (F.col("given") == 2) | assigned & ~plain, 1.0).when(plain, 0.0)


def label_known_findings(candidates: DataFrame) -> DataFrame:
    """Candidates whose nature is plain, with ``label`` 1 (secret) or 0."""
    return candidates.withColumn("label", known_label()).where("label is not null")


def fit_forest(findings: DataFrame, sample_size: int = TRAINING_FINDINGS) -> PipelineModel | float:
    """A random forest on about ``sample_size`` labelled findings, chosen by hash.

    If all findings have one label, that label is returned instead; without findings, 0.
    """
    counts = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if len(counts) < 2:
        return next(iter(counts), 0.0)
    # Each label gives up to half of the sample, and weighs as much as the other.
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_size / 2 / n))))
    weight = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, 1.0 / min(n, sample_size / 2))))
    place = F.pmod(F.xxhash64("doc", "word_no", "candidate"), F.lit(1_000_000)) / 1_000_000
    sample = findings.where(place < share[F.col("label")]).withColumn("weight", weight[F.col("label")] * 1000)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, weightCol="weight", minInstancesPerNode=1)
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def score_candidates(candidates: DataFrame, forest: PipelineModel | float) -> DataFrame:
    """Add ``score``, the forest's probability that a candidate is a secret."""
    if isinstance(forest, float):
        return candidates.withColumn("score", F.lit(forest))
    scored = forest.transform(candidates).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*candidates.columns, "score")


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, least_score: float = 0.5, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per secret in the whole texts: the id, word_no, secret and score.

    ``findings`` are labelled candidates (``find_candidates`` with a ``label``
    of 0 or 1) to train on; by default those of ``docs`` whose nature is plain.
    Of these, given credentials have a score of 1, however rare their kind is.
    Null and empty texts hold none. Repeated rows give repeated findings.
    """
    candidates = cut_lineage(find_candidates(docs, common_words(docs, text_column=text_column), id_column, text_column))
    forest = fit_forest(label_known_findings(candidates) if findings is None else findings)
    scored = score_candidates(candidates, forest)
    if findings is None:
        scored = scored.withColumn("score", F.when((F.col("given") > 0) & (known_label() == 1), 1.0).otherwise(F.col("score")))
    return scored.where(F.col("score") >= least_score).select(
        F.col("doc").alias(id_column), "word_no", F.col("candidate").alias("secret"), "score"
    )


def redact_secrets(docs: DataFrame, mask: str = "[secret]", id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``; all rows and other columns stay.

    A secret that is a plain word is replaced only after ``=`` or ``:``, where it was found, so that the word itself stays.
    Of any other, every copy in the text goes, unless it is part of a longer string of letters and digits.
    """
    doc, found_secrets = free_name(docs, "doc"), free_name(docs, "secrets")
    secrets = (
        scan_secrets(docs, id_column=id_column, text_column=text_column, **options)
        .groupBy(F.col(id_column).alias(doc))
        .agg(F.collect_set("secret").alias(found_secrets))  # bounded by the texts of one id
    )
    longest_first = F.transform(
        F.sort_array(F.transform(found_secrets, lambda s: F.struct(F.length(s).alias("n"), s.alias("s"))), asc=False), lambda x: x["s"]
    )
    before = lambda s: F.when(s.rlike("^[A-Za-z]?[a-z]*$"), r"([=:]\s*[\"']?)").otherwise("((?<![A-Za-z0-9]))")
    quoted = lambda s: F.concat(before(s), F.lit(r"\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    literal_mask = F.lit("$1" + mask.replace("\\", r"\\").replace("$", r"\$"))
    clean = F.aggregate(longest_first, F.col(text_column), lambda text, s: F.regexp_replace(text, quoted(s), literal_mask))
    found = docs.join(secrets, docs[id_column].eqNullSafe(secrets[doc]), "left")
    return found.withColumn(text_column, F.when(F.col(found_secrets).isNull(), F.col(text_column)).otherwise(clean)).select(*docs.columns)
