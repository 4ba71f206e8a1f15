"""Finds and masks personal data: identifiers by their form, and words that give a masked identifier away.

Mail addresses, IP addresses, card and phone numbers are found by pattern. Once such an identifier is masked, other words of its
text may still reveal it. How much they do is estimated from the whole corpus: a word whose texts mostly hold the identifier
discloses a large share of the information the identifier carries. Words above a threshold are masked too, wherever they
stand in a text with that identifier. As few texts are weak evidence, the share is a lower confidence bound, and a single common text is none:
words that occur in one text only stay readable. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logstats.config import materialize
from logstats.llm.key_filter import key_filter

#: Patterns of the identifiers. Possessive quantifiers and look-behinds keep their time linear in the text; they match what
#: the plain forms do: a match begins where a run of its characters does, or right after the previous match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no match of the kind.
_HINTS = {"email": "@", "phone": "+"}
KINDS = tuple(PATTERNS)
TERM = "term"
_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
_WORD, _NO_WORD = r"[\p{L}\p{M}]+", r"[^\p{L}\p{M}]+"
_BLOCK = 256
#: What every identifier holds: an at sign, or four digits with nothing but blanks, dots, dashes and brackets between them.
_POSSIBLE = r"@|[0-9](?:[\x20().-]*+[0-9]){3}"
#: Standard score of the one-sided 90% confidence bound.
_Z = 1.28


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right: from the right, every second digit counts double, less 9 if above 9."""
    figures = F.split(F.reverse(digits), "")
    doubled = lambda d: F.translate(d, "0123456789", "0246813579")
    total = F.aggregate(
        F.transform(figures, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d).cast("int")), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}\z")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _running_totals(numbers: Column) -> Column:
    """The sum of all earlier numbers at each place. Sums run within blocks, then over blocks, to keep array copies short."""
    ints = "cast(array(0) as array<int>)"
    sums = lambda values: F.aggregate(values, F.expr(ints), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    numbers_of = lambda block: F.slice(numbers, block * _BLOCK + 1, _BLOCK)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / _BLOCK).cast("int")), lambda block: sums(numbers_of(block)))
    whole = F.struct(blocks.alias("blocks"), sums(F.transform(blocks, lambda b: F.element_at(b, -1))).alias("offsets"))
    return F.flatten(F.transform(F.array(whole), lambda w: F.flatten(
        F.transform(w["blocks"], lambda b, i: F.transform(F.slice(b, 1, F.size(b) - 1), lambda n: n + F.get(w["offsets"], i))))))


def _words(texts: DataFrame) -> DataFrame:
    """``(text_key, term, start, end)``: the lower-cased words of ``texts (text_key, rest)`` with their places."""
    # Each step is a column of its own: within a lambda it would be computed again for every word.
    split = texts.select("text_key", F.regexp_extract_all("rest", F.lit(_WORD), F.lit(0)).alias("values"), F.split("rest", _WORD, -1).alias("gaps"))
    split = split.withColumn("lengths", F.transform("values", lambda v, i: F.length(F.get("gaps", i)) + F.length(v)))
    split = split.withColumn("before", _running_totals(F.col("lengths")))
    start = lambda i: F.get("before", i) + F.length(F.get("gaps", i))
    place = lambda v, i: F.struct(F.lower(v).alias("term"), start(i).alias("start"), (start(i) + F.length(v)).alias("end"))
    return split.select("text_key", F.explode(F.transform("values", place)).alias("w")).select("text_key", "w.*")


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_key, identifiers, rest)`` of every whole text; null texts count as empty.

    ``identifiers`` holds ``(kind, start, end, value)`` by kind as listed in ``KINDS``, then by start, in code points. ``rest`` is the
    text with blanks in place of mail addresses, the only identifiers with letters; it is null in texts without identifiers.
    """
    found = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    arrays = {}
    for kind, pattern in PATTERNS.items():
        hint = F.col("text").contains(_HINTS[kind]) if kind in _HINTS else F.col("text").rlike("[0-9]")
        arrays[f"{kind}_values"] = F.when(hint, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        arrays[f"{kind}_gaps"] = F.when(hint, F.split("text", pattern, -1))
    found = found.withColumns(arrays)

    def ends(kind: str) -> Column:
        lengths = F.transform(f"{kind}_values", lambda v, i: F.length(F.get(f"{kind}_gaps", i)) + F.length(v))
        return F.when(F.size(f"{kind}_values") > 0, _running_totals(lengths))

    found = found.withColumns({f"{kind}_at": ends(kind) for kind in KINDS})

    def identifiers(kind: str) -> Column:
        def one(value: Column, i: Column) -> Column:
            start = F.get(f"{kind}_at", i) + F.length(F.get(f"{kind}_gaps", i))
            return F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
        none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
        return F.when(F.size(f"{kind}_values") > 0, F.filter(F.transform(f"{kind}_values", one), lambda p: _valid(kind, p.value))).otherwise(none)

    blank = lambda gap, i: F.concat(gap, F.repeat(F.lit(" "), F.coalesce(F.length(F.get("email_values", i)), F.lit(0))))
    rest = F.when(F.size("email_values") > 0, F.array_join(F.transform("email_gaps", blank), "")).otherwise(F.col("text"))
    found = found.select("id", F.xxhash64("text").alias("text_key"), F.concat(*map(identifiers, KINDS)).alias("identifiers"), rest.alias("rest"))
    return found.withColumn("rest", F.when(F.size("identifiers") > 0, F.col("rest")))


def _holders(held: DataFrame, min_texts: int) -> DataFrame:
    """``(text_key, holder, with_holder)``: what each text holds that words can disclose, and in how many texts that stands.

    A holder is an identifier; identifiers that stand in the very same texts have the same counts and are one holder. All identifiers
    of a kind that stand in fewer than ``min_texts`` texts are a further holder, as words may go with many of them.
    """
    values = materialize(held.select("text_key", F.explode("identifiers").alias("i")).select("text_key", "i.kind", "i.value").distinct(), "identifier_texts")
    texts = values.groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("with_holder"), F.bit_xor("text_key").alias("one"), F.bit_xor(F.xxhash64("text_key")).alias("two"))
    texts = texts.select("kind", "value", "with_holder", F.xxhash64("with_holder", "one", "two").alias("holder"))
    single = materialize(values.join(texts, ["kind", "value"]), "identifier_counts")
    pooled = single.where(F.col("with_holder") < min_texts).select("text_key", "kind").distinct()
    kinds = pooled.groupBy("kind").agg(F.count(F.lit(1)).alias("with_holder"))
    pooled = pooled.join(F.broadcast(kinds), "kind")  # one row for each kind
    return single.select("text_key", "holder", "with_holder").distinct().unionByName(pooled.select("text_key", F.xxhash64("kind").alias("holder"), "with_holder"))


def _possible_copies(texts: DataFrame) -> Callable[[Column], Column]:
    """A test of text keys that all keys which occur in several rows of ``texts`` pass, and few others."""
    copied = materialize(texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("text_key"), "copied_texts")
    return key_filter(copied, "text_key")


def _word_counts(docs: DataFrame, found: DataFrame, text_col: str) -> DataFrame:
    """``(term_key, with_term)``: in how many different texts each word stands outside mail addresses, if in more than one.

    Words of texts without copies are counted where the texts lie. Only for texts that may have copies, hashes of text and word are moved to
    count each of them once. ``found`` has the ``text_key`` of every row of ``docs``.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rest = F.when(text.contains(_HINTS["email"]), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    keyed = docs.select(F.xxhash64(text).alias("text_key"), rest.alias("rest"))
    copied = _possible_copies(found)(F.col("text_key"))
    words = lambda rows: rows.select("text_key", F.explode(F.array_distinct(F.split(F.lower("rest"), _NO_WORD))).alias("term")).select(
        "text_key", F.xxhash64("term").alias("term_key"))
    once = words(keyed.where(~copied)).select("term_key")
    counted = once.unionByName(words(keyed.where(copied)).distinct().select("term_key"))
    return counted.groupBy("term_key").agg(F.count(F.lit(1)).alias("with_term")).where("with_term > 1")


def _least_share(part: Column, whole: Column) -> Column:
    """Lower confidence bound (Wilson's) of a share that is seen as ``part`` of ``whole``."""
    p = part / whole
    spread = _Z * F.sqrt(p * (1 - p) / whole + _Z**2 / (4 * whole * whole))
    return (p + _Z**2 / (2 * whole) - spread) / (1 + _Z**2 / whole)


def disclosing_terms(docs: DataFrame, found: DataFrame, words: DataFrame, threshold: float, min_texts: int, text_col: str = "text") -> DataFrame:
    """``(text_key, term)``: the words of each text that disclose at least ``threshold`` of the information of an identifier in it.

    With counts of different texts, the share is ``ln(p N / n(v)) / ln(N / n(v))``: the pointwise mutual information of word and identifier over the
    identifier's information content, where ``p`` is the lower confidence bound of ``n(t, v) / n(t)``. Both must share two texts or more.
    ``found`` has the identifiers of all texts, ``words`` the ``(text_key, term)`` of texts that hold some.
    """
    total = found.select("text_key").distinct().agg(F.count(F.lit(1)).alias("texts"))
    holders = _holders(found.where(F.size("identifiers") > 0), min_texts).crossJoin(F.broadcast(total))  # total is a single row
    information = F.ln(F.greatest("texts", F.col("with_holder") + 1) / F.col("with_holder"))
    # A word in more texts than this can't reach the threshold, even if it stands in all texts of the holder.
    most = F.col("with_holder") * F.exp(information * (1 - threshold)) * (1 + 1e-9)
    holders = holders.where("with_holder > 1").select("text_key", "holder", information.alias("information"), most.alias("most"))
    counted = words.distinct().withColumn("term_key", F.xxhash64("term")).join(_word_counts(docs, found, text_col), "term_key")
    pairs = materialize(counted.join(holders, "text_key").where("with_term <= most").drop("most", "term"), "words_and_holders")
    both = pairs.groupBy("holder", "term_key").agg(F.count(F.lit(1)).alias("both"), F.first("with_term").alias("with_term"), F.first("information").alias("information"))
    share = 1 + F.ln(_least_share(F.col("both"), F.greatest("with_term", "both"))) / F.col("information")
    disclosing = both.where((F.col("both") > 1) & (share >= threshold)).select("holder", "term_key")
    keys = pairs.join(disclosing, ["holder", "term_key"]).select("text_key", "term_key").distinct()
    return words.distinct().withColumn("term_key", F.xxhash64("term")).join(keys, ["text_key", "term_key"]).select("text_key", "term")


def find_personal_data(
    docs: DataFrame, threshold: float = 0.8, min_texts: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(id, text_key, spans)`` of every text of ``docs``: its identifiers, then the words that give them away.

    ``spans`` holds ``(kind, start, end)`` in code points, ends exclusive. ``text_key`` is a hash of the text, so that ids that
    occur with several texts keep their own spans. A null text counts as empty and has no spans. Words are judged for each
    identifier, and for those in fewer than ``min_texts`` texts also by kind.
    """
    found = materialize(find_identifiers(docs, id_col, text_col), "identifiers")
    holds = F.size("identifiers") > 0
    places = materialize(_words(found.where(holds).select("text_key", "rest").dropDuplicates(["text_key"])), "words_near_identifiers")
    disclosing = disclosing_terms(docs, found, places.select("text_key", "term"), threshold, min_texts, text_col)
    terms = places.join(disclosing, ["text_key", "term"]).groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("terms"))
    spans = F.transform("identifiers", lambda i: F.struct(i.kind.alias("kind"), i.start.alias("start"), i.end.alias("end")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
    with_terms = found.where(holds).join(terms, "text_key", "left").select("id", "text_key", F.concat(spans, F.coalesce("terms", none)).alias("spans"))
    return with_terms.unionByName(found.where(~holds).select("id", "text_key", none.alias("spans"))).withColumnRenamed("id", id_col)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        grown = F.concat(state["done"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(
            F.when(span["start"] >= state["at"], grown).otherwise(state["done"]).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(order, start, step, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1)))).otherwise(text)


def mask_personal_data(docs: DataFrame, threshold: float = 0.8, min_texts: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with its personal data masked in ``text_col``; all rows and other columns stay as they are, and so do null and empty texts.

    Only texts that can hold an identifier are moved.
    """
    spans = find_personal_data(docs, threshold, min_texts, id_col, text_col).where(F.size("spans") > 0)
    spans = spans.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_id", "_key"])
    possible = F.coalesce(docs[text_col].cast("string").rlike(_POSSIBLE), F.lit(False))
    some, others = docs.where(possible), docs.where(~possible)
    joined = some.join(spans, some[id_col].eqNullSafe(spans["_id"]) & (F.xxhash64(some[text_col].cast("string")) == spans["_key"]), "left")
    text = F.when(spans["_spans"].isNull(), some[text_col]).otherwise(masked(some[text_col], spans["_spans"]))
    return joined.select(*[text.alias(c) if c == text_col else some[c] for c in docs.columns]).union(others)
