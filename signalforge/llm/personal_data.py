"""Personal data in texts: strict patterns first, then identifiers that stand where such data usually stand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalforge.llm.common import bound, running, text_bytes, unused_name
from signalforge.session import materialize
from signalforge.sources.tables import read_table

#: Kinds in the order in which their spans are listed. Possessive quantifiers and the look at the character
#: before keep matching linear on long runs; they change no match, since no shorter match could succeed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Other runs that may be identifiers: at least five characters, a digit or an at sign among them.
CANDIDATE = r"(?<![A-Za-z0-9._%+@-])(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9._%+@-]{4,}[A-Za-z0-9]"
#: Groups of digits joined by spaces, brackets, dots or hyphens, such as a phone number without a plus sign. They end
#: before a group that a letter follows.
DIGIT_GROUPS = r"(?:(?=\()|(?<![A-Za-z0-9._%+@-]))(?=(?:[ ().-]{0,3}[0-9]){7})\(?[0-9]++(?:[ ().-]{1,3}[0-9]++(?![A-Za-z_%+@]|[.-][A-Za-z]))++"
FEWEST_DIGITS = 7
CONTEXT_CHARACTERS = 48
#: Different known values that a pattern needs, and how sure patterns and discoveries must be.
SUPPORT, PATTERN_CONFIDENCE, VALUE_CONFIDENCE = 5, 0.8, 0.9
SPAN = "struct<kind:int,start:int,end:int,value:string,before:string>"


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Array of the pattern's matches: ``kind``, ``start``, ``end`` (exclusive), ``value`` and the characters ``before``."""
    between = F.zip_with(
        F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARACTERS)).alias("before"), value.alias("value")),
    )

    def place(m: Column, at: Column) -> Column:
        start, end = at + m.gap, at + m.gap + F.length(m.value)
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), m.value.alias("value"), m.before.alias("before"))

    def placed(matches: Column) -> Column:
        return F.zip_with(matches, running(matches, 0, lambda at, m: at + m.gap + F.length(m.value)), place)

    found = bound(F.filter(between, lambda m: m.value.isNotNull()), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def digits(span: Column) -> Column:
    return F.regexp_replace(span.value, "[^0-9]", "")


def apart(some: Column, others: Column) -> Column:
    """The spans of ``some`` that share no character with one of ``others``, in text order.

    Both are put in one order. A span meets one before it if that ends later than the span starts, and one behind it
    if that starts before the span ends; so two runs over the order find all of them.
    """
    mark = "struct<start:int,end:int,span:" + SPAN + ">"
    one_order = F.array_sort(F.concat(
        F.transform(some, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.alias("span")).cast(mark)),
        F.transform(others, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(None).alias("span")).cast(mark)),
    ))

    def kept(spans: Column) -> Column:
        return F.filter(spans, lambda s: s.isNotNull())

    def free_before(spans: Column) -> Column:
        ends = running(spans, 0, lambda end, s: F.when(s.span.isNull(), F.greatest(end, s.end)).otherwise(end))
        return kept(F.zip_with(spans, ends, lambda s, end: F.when(s.span.isNull() | (end <= s.start), s)))

    def free_behind(spans: Column) -> Column:
        starts = running(spans, 2**31 - 1, lambda start, s: F.when(s.span.isNull(), F.least(start, s.start)).otherwise(start))
        return F.reverse(kept(F.zip_with(spans, starts, lambda s, start: F.when(start >= s.end, s.span))))

    alone = bound(F.reverse(bound(one_order, free_before)), free_behind)
    return F.when((F.size(some) > 0) & (F.size(others) > 0), alone).otherwise(some)


def strict_spans(text: Column) -> Column:
    """Emails, IP addresses, card numbers (13 to 19 digits with a right check digit) and phone numbers (9 to 15 digits)."""

    valid = {
        "ip": lambda s: s.value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }
    found = {k: spans(text, p, n) for n, (k, p) in enumerate(PATTERNS.items())}
    return F.concat(*[F.filter(s, valid[k]) if k in valid else s for k, s in found.items()])


def patterns_before(before: Column) -> Column:
    """The lexical patterns that a place matches: the last word before it, and the last two."""
    words = F.split(F.lower(F.trim(before)), r"\s+")
    return F.filter(F.array(F.element_at(words, -1), F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2), " ")), lambda p: p != "")


def discover(places: DataFrame) -> DataFrame:
    """(``value``, ``kind``) of values that stand in places typical of one kind.

    ``places`` has ``value``, ``kind`` (null where unknown) and the text ``before``. Patterns and values form a
    graph. In each round a pattern's confidence is the share of its different values that are known to be of
    one kind, and a value's confidence that not all of its patterns err. Sure values count as known from then
    on, and rounds go on until one finds no new value.
    """
    graph = materialize(places.select(F.explode(F.array_distinct(patterns_before(F.col("before")))).alias("pattern"), "value", "kind").groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    found, before = None, 0
    while True:
        known = graph if found is None else graph.join(found.withColumnRenamed("kind", "new"), "value", "left").select("pattern", "value", F.coalesce("kind", "new").alias("kind"))
        counts = [F.count(F.when(F.col("kind") == k, 1)) for k in range(len(KINDS))]
        best = known.groupBy("pattern").agg(F.array(*counts).alias("counts"), F.count("*").alias("all"))
        sure = best.select("pattern", (F.array_position("counts", F.array_max("counts")) - 1).cast("int").alias("likely"), F.array_max("counts").alias("n"), "all")
        sure = sure.where((F.col("n") >= SUPPORT) & (F.col("n") >= PATTERN_CONFIDENCE * F.col("all")))
        doubt = F.exp(F.sum(F.log(1 - F.col("n") / (F.col("all") + 1))))
        new = (
            graph.where("kind is null").join(sure, "pattern").groupBy("value", "likely").agg((1 - doubt).alias("confidence"))
            .groupBy("value").agg(F.max_by("likely", "confidence").alias("kind"), F.max("confidence").alias("confidence"))
            .where(F.col("confidence") >= VALUE_CONFIDENCE).select("value", "kind")
        )
        found = materialize(new if found is None else found.unionByName(new.join(found, "value", "left_anti")))
        count = found.count()
        if count == before:
            return found
        before = count


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``key``, ``strict`` and ``found``, arrays of spans in text order within kinds.

    ``strict`` spans match a pattern and its checks; ``found`` are further identifiers discovered by the places in
    which they stand, none of them overlapping a strict span. Null and empty texts have neither. Other
    columns are ignored, and repeated rows stay.
    """
    content = F.coalesce(text, F.lit(""))
    read = docs.select(F.col(key).alias("key"), content.alias("text")).select(
        "key", F.array_sort(strict_spans(F.col("text"))).alias("strict"),
        F.filter(spans(F.col("text"), DIGIT_GROUPS, -1), lambda s: F.length(digits(s)) >= FEWEST_DIGITS).alias("groups"),
        spans(F.col("text"), CANDIDATE, -1).alias("runs"),
    )
    read = read.withColumn("groups", apart(F.col("groups"), F.col("strict")))
    other = F.concat("groups", apart(F.col("runs"), F.concat("strict", "groups")))
    rows = materialize(read.select(F.monotonically_increasing_id().alias("row"), "key", "strict", other.alias("other")))
    other = rows.select("row", F.explode("other").alias("o"))
    known = rows.select(F.explode("strict").alias("s")).select("s.value", "s.kind", "s.before")
    values = discover(known.unionByName(other.select("o.value", F.lit(None).cast("int").alias("kind"), "o.before")))
    span = F.struct("kind", "o.start", "o.end", "o.value", "o.before").cast(SPAN)
    found = other.withColumn("value", F.col("o.value")).join(values, "value").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    return rows.join(found, "row", "left").select(F.col("key").alias(key), "strict", F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("found"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(kinds, s.kind + 1), s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of strict matches in every document, their digest, and all spans found."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def count(number: int) -> Column:
        return F.size(F.filter("strict", lambda s: s.kind == number)).cast("long").alias(f"n_{KINDS[number]}")

    counts = [count(k) for k in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("strict", "found"))).alias("spans"))


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    kinds = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def rebuilt(points: Column) -> Column:
        """The text from its code points of four bytes each, which are found without reading what stands before them."""

        def put(s: Column, at: Column) -> Column:
            between = F.decode(F.substring(points, 4 * at + 1, 4 * (s.start - at)), "UTF-32")
            return F.when(s.start >= at, F.concat(between, F.element_at(kinds, s.kind + 1)))

        rest = F.substring(points, 4 * F.array_max(F.transform(found, lambda s: s.end)) + 1, F.length(points))
        pieces = bound(ordered, lambda spans: F.zip_with(spans, running(spans, 0, lambda at, s: F.greatest(at, s.end)), put))
        return F.concat(F.array_join(pieces, ""), F.decode(rest, "UTF-32"))

    return F.when(F.size(found) > 0, bound(F.encode(text, "UTF-32"), rebuilt)).otherwise(text)


def mask_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; all rows and other columns stay as they are."""
    row = unused_name(docs, "row")
    named = docs.withColumn(row, F.sha2(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"), F.lit(b" "), text_bytes(F.col(text))), 256))
    found = personal_data(named, row, text).select(row, F.concat("strict", "found").alias("spans")).where(F.size("spans") > 0).dropDuplicates([row])
    spans_of = unused_name(named, "spans")
    joined = named.join(found.withColumnRenamed("spans", spans_of), row, "left")
    return joined.withColumn(text, F.when(F.col(spans_of).isNull(), F.col(text)).otherwise(masked(F.col(text), F.col(spans_of)))).select(*docs.columns)
