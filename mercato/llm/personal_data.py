"""Find personal data by format and by the words that stand before it.

E-mail addresses, IP addresses, card and phone numbers that keep their usual
format are found by pattern. They are also the seeds of a search for those that
do not: words that precede seeds become patterns, patterns are scored by how
often what follows them is known to be personal data, and strings of a looser
format that follow high-scoring patterns are added. Patterns and strings score
each other for a few rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import SPACE_CHARS, ascii_lower, document_key, read_table, space_words, stored

KINDS = ("email", "ip", "card", "phone")

#: The usual formats. A match can only begin where a run of its characters
#: begins or the last match ended, so long runs are read once.
LOCAL = "A-Za-z0-9._%+-"
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
STRICT = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser formats, accepted only where the words before them speak for it.
LOOSE = {
    "email": r"(?<![\w.])[\w.-]{1,64}(?:\s?[(\[]at[)\]]\s?|@)[\w-]{1,63}(?:(?:\.|\s?[(\[]dot[)\]]\s?)[\w-]{1,63}){0,8}",
    "ip": r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])",
    "card": r"(?<![\w.-])[0-9]{4}(?:[ .-]?[0-9]{4}){2}(?:[ .-]?[0-9]{1,7})(?![\w-])",
    "phone": r"(?<![\w.(-])\(?[0-9]{2,4}\)?[ ./-]?[0-9]{3,4}[ ./-]?[0-9]{3,5}(?![\w-])",
}

SPAN = "struct<start:int,end:int,value:string,before:string>"
MARK = "\u0001"
#: Stands for the words that are missing before the start of a text.
START = "_start_"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """The pattern's leftmost matches as structs of start, end, value and the 80 characters before.

    Before a match, earlier ones read as one word that names their kind, so
    the second item of a list has words before it that other lists share.

    The text is split at marks set around each match; positions are sums of the
    pieces' lengths, in characters.
    """
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, "\u0002"), f"(?:{pattern})", f"{MARK}$0{MARK}"), MARK)
    begin = F.struct(F.lit(0).alias("at"), F.lit(f"{START} {START} ").alias("before"), F.lit(False).alias("inside"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(a: Column, piece: Column) -> Column:
        end = a["at"] + F.length(piece)
        span = F.struct(a["at"].alias("start"), end.alias("end"), piece.alias("value"), a["before"].alias("before"))
        read = F.when(a["inside"], F.lit(f" _{kind}_ ")).otherwise(F.right(piece, F.lit(80)))
        return F.struct(
            end.alias("at"), F.right(F.concat(a["before"], read), F.lit(80)).alias("before"), (~a["inside"]).alias("inside"), F.when(a["inside"], F.array_append(a["found"], span)).otherwise(a["found"]).alias("found")
        )

    return F.when(F.size(pieces) > 1, F.aggregate(pieces, begin, step, lambda a: a["found"])).otherwise(begin["found"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits in the value pass the Luhn check."""
    each = F.split(F.reverse(digits(value)), "")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    weighed = F.transform(each, lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(weighed, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")
    if kind == "card":
        return luhn(value)
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def is_valid(kind: str):
    """A test of matches for what the kind's pattern cannot express."""
    return lambda m: valid(kind, m["value"])


def context(before: Column) -> Column:
    """The last two words before a match in lower case without punctuation; one or none if the rest is blank."""
    words = F.reverse(space_words(ascii_lower(before)))
    word = lambda i: F.coalesce(F.get(words, F.lit(i)), F.lit(""))
    return F.regexp_replace(F.concat(word(1), F.lit(" "), word(0)), "[^\\w ]+", "")


def scored_values(edges: DataFrame, rounds: int, min_known: int) -> DataFrame:
    """Confidence from 0 to 1 of each (kind, value) in the graph of contexts and values.

    `edges` holds distinct (kind, context, value, known). A context scores the
    share of its values that are trusted, one more value counted as untrusted,
    if it stands before at least `min_known` of them; a value scores its best
    context, and known values always 1.
    """
    values = edges.groupBy("kind", "value").agg(F.max("known").cast("double").alias("score"))
    for _ in range(rounds):
        contexts = (
            edges.join(values, ["kind", "value"]).groupBy("kind", "context")
            .agg(F.sum("score").alias("trusted"), F.count("*").alias("all"))
            .where(F.col("trusted") >= min_known)
            .select("kind", "context", (F.col("trusted") / (F.col("all") + 1)).alias("confidence"))
        )
        values = (
            edges.join(contexts, ["kind", "context"], "left").groupBy("kind", "value")
            .agg(F.greatest(F.max("known").cast("double"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score"))
        )
    return values


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = 2, min_known: int = 5, min_score: float = 0.8) -> DataFrame:
    """One row per document with arrays `base` and `added` of (start, kind, end).

    `base` has the matches of the usual formats, kind by kind; `added` those of
    the looser formats that score `min_score` by the words before them and do
    not overlap a base match. Positions count characters from 0 and ends are
    exclusive; `kind` is the number in `KINDS`. `key` identifies the document
    and its text. Null texts count as empty; repeated rows each get their row;
    other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    plain = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), context(m["before"]).alias("context"))
    hint = {"email": "@", "phone": "+"}

    def spans(forms: dict, check: bool) -> list[Column]:
        out = []
        for number, kind in enumerate(KINDS):
            found = matches(F.col("text"), forms[kind], kind)
            if check:
                found = F.filter(found, is_valid(kind))
            found = F.transform(found, plain(number))
            out.append(F.when(F.contains("text", F.lit(hint[kind])), found) if check and kind in hint else found)
        return [F.coalesce(x, F.array().cast("array<struct<start:int,kind:int,end:int,value:string,context:string>>")) for x in out]

    # The texts are read once; what was found in them is small and is stored.
    found = stored(rows.select("doc_id", document_key("doc_id", "text").alias("key"), F.concat(*spans(STRICT, True)).alias("base"), F.concat(*spans(LOOSE, False)).alias("loose")), "personal-data")
    free = F.filter("loose", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = found.withColumn("loose", free)
    each = lambda column, known: found.select(F.explode(column).alias("m")).select("m.kind", "m.context", "m.value", F.lit(known).alias("known"))
    edges = each("base", 1).unionByName(each("loose", 0)).groupBy("kind", "context", "value").agg(F.max("known").alias("known"))
    trusted = scored_values(edges, rounds, min_known).where(F.col("score") >= min_score).select("kind", "value")
    added = (
        found.select("key", F.explode(F.array_distinct("loose")).alias("m")).select("key", "m.*").distinct()
        .join(trusted, ["kind", "value"]).groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("added"))
    )
    places = F.sort_array(F.transform("base", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"))))
    return found.join(added, "key", "left").select("doc_id", "key", places.alias("base"), F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in capitals between angle brackets.

    Of spans that overlap, the first names what replaces them all.
    """
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        between = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        done = F.when(s["start"] >= a["at"], F.concat(a["done"], between, F.get(names, s["kind"]))).otherwise(a["done"])
        return F.struct(done.alias("done"), F.greatest(a["at"], s["end"]).alias("at"))

    joined = F.aggregate(spans, begin, step, lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def mask_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of `docs` with personal data in the text masked; null texts stay null, other columns may have any name."""
    found = personal_data(docs, doc_id, text, **options)
    spans = found.select(F.col("key").alias("_key"), F.sort_array(F.concat("base", "added")).alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["_key"])
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row")
    rows = docs.select(row, F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text")).select("_row", document_key("_id", "_text").alias("_key"))
    own = F.col("_row").getField
    clean = F.when(F.col("_spans").isNull(), own(text)).otherwise(masked(own(text), F.col("_spans")))
    return rows.join(spans, "_key", "left").select(*((clean if c == text else own(c)).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document of the corpus: counts per kind and all places."""
    found = personal_data(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )
