"""Personal data in texts: fixed formats first, then identifiers found by their surroundings.

E-mail addresses, IP addresses, payment cards and phone numbers have formats
that are matched directly. These finds are the seeds of a bootstrap: the words
in front of them become lexical patterns, and patterns and the identifiers
they precede form a graph. A pattern scores for a kind by the share of its
identifiers that are of that kind, an unseen identifier by the patterns in
front of it, and so on in turns. Patterns with a high score and enough
different seeds then mark unseen identifiers as personal data of their kind.

All of it is Spark SQL expressions; the graph holds only identifiers and the
one or two words before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.sources.scratch import ensure_checkpoint_dir

#: Kinds in order. Possessive quantifiers and the conditions at the start keep matching linear in the text.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test for texts that can hold each kind.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: What joins two groups of digits: a space or dash, brackets, or both.
JOINT = r"(?:\)?[\x20-]\(?|\)\(?|\()"
#: Other identifiers are words with an @, groups of digits, or words with digits, the last two with at least four digits.
#: A group of seven digits or more is complete: no other follows it. The number of groups is bounded to keep matching linear.
IDENTIFIER = (
    r"(?<![A-Za-z0-9._@+-])(?:"
    r"[A-Za-z0-9._+-]*+@[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)*+"
    rf"|\(?(?=[0-9](?:{JOINT}?[0-9]){{3}})(?:[0-9]{{1,6}}+{JOINT}(?=[0-9])){{1,18}}+[0-9]++(?![A-Za-z0-9_@+]|[.-][A-Za-z0-9])"
    r"|(?:[A-Za-z._@+-]*+[0-9]){4}[A-Za-z0-9._@+-]*+)"
)
PIECE = 200
CONTEXT_CHARS = 60
ROUNDS = 3
MIN_SEEDS = 5
MIN_SCORE = 0.8


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, value), in code points; end exclusive."""
    # One pass over the matches, each with the text between it and the one before.
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")),
    )

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.when(match["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def moved(span: Column, by: Column) -> Column:
        return F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"].alias("value"))

    def append(state: Column, part: Column) -> Column:
        spans = F.transform(part["spans"], lambda span: moved(span, state["at"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["spans"], F.array(spans)).alias("spans"))

    # Growing an array copies it, so long lists of matches are placed in pieces.
    pieces = F.transform(
        F.array(found),
        lambda every: F.transform(
            F.sequence(F.lit(1), F.size(every), F.lit(PIECE)),
            lambda first: F.aggregate(F.slice(every, first, PIECE), F.struct(F.lit(0).alias("at"), none.alias("spans")), place),
        ),
    )[0]
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("spans"))
    return F.flatten(F.aggregate(pieces, nothing, append)["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid(kind: str, value: Column) -> Column:
    """Checks that a format alone doesn't express."""
    if kind == "ip":
        return value.rlike(r"^(0*([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])(\.|$)){4}$")
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def words_before(text: Column, start: Column) -> Column:
    """Lexical patterns of a place in the text: the word before it, and the two words before it."""
    near = F.substring(text, F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS)))
    near = F.regexp_replace(F.lower(near), r"[\x20\x09-\x0D]+", " ")
    return F.array_distinct(F.array(F.regexp_extract(near, r"([^ ]+) ?$", 1), F.regexp_extract(near, r"([^ ]+ [^ ]+) ?$", 1)))


def valid_spans(kind: str, order: int) -> Column:
    """The matches in the column ``kind`` that pass its checks."""
    return F.transform(
        F.filter(kind, lambda m: is_valid(kind, m["value"])),
        lambda m: F.struct(m["start"], F.lit(order).alias("rank"), m["end"], F.lit(kind).alias("kind"), m["value"]),
    )


def scan(docs: DataFrame) -> DataFrame:
    """(id, text) -> id, version (hash of the text), base spans and other identifiers, with the words before them."""
    text = F.col("text")
    rows = docs.select("id", F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    for order, kind in enumerate(FORMATS):
        hint = text.contains(HINTS[kind]) if HINTS[kind] else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
        rows = rows.withColumn(kind, matches(F.when(hint, text).otherwise(""), FORMATS[kind]))
        rows = rows.withColumn(kind, valid_spans(kind, order))
    rows = rows.withColumn("base", F.array_sort(F.concat(*FORMATS))).drop(*FORMATS)
    rows = rows.withColumn("others", matches(F.when(text.rlike("[0-9@]"), text).otherwise(""), IDENTIFIER))
    new = F.filter(
        "others",
        lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])),
    )
    def placed(m: Column, kind: Column) -> Column:
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"), kind.alias("kind"), m["value"].alias("value"), words_before(text, m["start"]).alias("patterns")
        )

    seen = F.transform("base", lambda b: placed(b, b["kind"]))
    unseen = F.transform(new, lambda m: placed(m, F.lit(None).cast("string")))
    return rows.select("id", "version", F.transform("base", lambda b: b.dropFields("value")).alias("base"), F.concat(seen, unseen).alias("identifiers"))


def trusted_patterns(identifiers: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(pattern, value, kind) -> patterns (pattern, kind) that reliably precede one kind of identifier.

    ``kind`` is null for identifiers of unknown kind. A pattern's score is the
    mean score of the distinct identifiers it precedes, with one unknown added
    so that few finds prove little; an unknown identifier's is the mean score
    of its patterns.
    """
    edges = identifiers.where("pattern <> ''").distinct().checkpoint()
    sizes = edges.groupBy("pattern").agg((F.countDistinct("value") + 1).alias("total"))
    seeds = edges.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.countDistinct("value").alias("seeds"))
    strong = seeds.where(F.col("seeds") >= MIN_SEEDS).join(sizes, "pattern")
    unknown = edges.where("kind IS NULL").select("pattern", "value")
    among = unknown.groupBy("value").agg(F.count("pattern").alias("patterns"))
    scores = strong.withColumn("score", F.col("seeds") / F.col("total"))
    for _ in range(rounds):
        values = (
            unknown.join(scores.select("pattern", "kind", "score"), "pattern")
            .groupBy("value", "kind")
            .agg(F.sum("score").alias("score"))
            .join(among, "value")
            .select("value", "kind", (F.col("score") / F.col("patterns")).alias("score"))
        )
        gained = unknown.join(values, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("gained"))
        scores = (
            strong.join(gained, ["pattern", "kind"], "left")
            .withColumn("score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("total"))
            .drop("gained")
            .checkpoint()
        )
    return scores.where(F.col("score") >= MIN_SCORE).select("pattern", "kind")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, base and spans, both arrays of (start, rank, end, kind).

    ``base`` holds what the fixed formats match and ``spans`` adds what the
    trusted patterns find; ``rank`` is the kind's place in ``FORMATS``. Spans
    are in order of start and rank. Null and empty texts have none; repeated
    rows stay and have the same spans.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scanned = scan(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).checkpoint()
    places = scanned.select("id", "version", F.explode("identifiers").alias("found")).select("id", "version", "found.*")
    places = places.withColumn("pattern", F.explode("patterns"))
    trusted = trusted_patterns(places.select("pattern", "value", "kind")).withColumnRenamed("kind", "of_kind")
    rank = F.array_position(F.array(*map(F.lit, FORMATS)), F.col("of_kind")).cast("int") - 1
    added = (
        places.where("kind IS NULL")
        .join(trusted, "pattern")
        .select(F.col("id").alias("_id"), F.col("version").alias("_version"), F.struct("start", rank.alias("rank"), "end", F.col("of_kind").alias("kind")).alias("span"))
        .groupBy("_id", "_version")
        .agg(F.collect_set("span").alias("added"))
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return scanned.join(added, same, "left").select(
        F.col("id").alias("doc_id"), "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("spans")
    )
