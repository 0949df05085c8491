"""Document fingerprints from spot signatures, in Spark SQL functions only.

Common words such as "the" occur all over running text but hardly in menus or
tables. Each one anchors a signature: itself and the next content words after
it. The set of these signatures is the document's fingerprint. Two documents
are as alike as their sets overlap; sets whose sizes are too far apart cannot be
alike, so the size class tells which documents are worth comparing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import BUCKET, with_buckets
from tidewater.session import shared_dir

# The most common function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to a in is that for it as was with be by on are this an or from at not have had his her they which you were but their one all we there been has when who will more no if out so "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über so zum war haben nur oder aber vor zur bis "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou son aux d'un cette ces sa mais comme on tout nous sans "
    "el y los del las por con para una su al lo como más pero sus le ya o este sí porque esta entre cuando muy sin sobre también me hasta hay donde quien desde todo nos durante"
).split()
ANCHORS = sorted(set(ANCHORS))
CHAIN = 2  # content words in a signature
SHORT = 24  # in texts of no more words, every word is an anchor
REACH = 6  # how many words after the anchor may hold them
BLANKS = " \t\n\v\f\r"
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def spots(text: Column) -> Column:
    """The distinct signatures of a text, as sorted hashes; of a text without anchors, its word chains.

    One word in eight, chosen by hash, is an anchor too, for texts that use no common words.
    """
    plain = F.btrim(F.translate(F.lower(F.coalesce(text, F.lit(""))), PUNCTUATION, ""), F.lit(BLANKS))
    words = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, r"[\x20\x09-\x0D]+"))

    def chain(all_words: Column, at: Column) -> Column:
        after = F.array(*[F.get(all_words, at + k) for k in range(1, REACH + 1)])
        content = F.filter(after, lambda w: w.isNotNull() & ~w.isin(ANCHORS))
        return F.concat_ws(" ", F.slice(content, 1, CHAIN))

    def signatures(all_words: Column) -> Column:
        anchor = lambda w: w.isin(ANCHORS) | (F.pmod(F.hash(w), F.lit(8)) == 0) | (F.size(all_words) <= SHORT)
        anchored = F.transform(all_words, lambda w, k: F.when(anchor(w), F.hash(w, chain(all_words, k))))
        return F.filter(anchored, lambda s: s.isNotNull())

    def chains(all_words: Column) -> Column:
        return F.transform(all_words, lambda w, k: F.hash(w, F.get(all_words, k + 1), F.get(all_words, k + 2)))

    # Lambda variables name the words and the result, so that each is computed once per text.
    found = F.transform(F.array(words), lambda w: F.struct(w.alias("words"), signatures(w).alias("own")))
    chosen = F.transform(found, lambda x: F.when(F.size(x["own"]) > 0, x["own"]).otherwise(chains(x["words"])))
    return F.sort_array(F.array_distinct(F.get(chosen, F.lit(0))))


def as_text(signatures: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in order."""
    return F.concat_ws(" ", F.transform(signatures, lambda s: F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; two empty sets are equal."""
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, F.lit(1.0)).otherwise(common / (F.size(a) + F.size(b) - common))


def size_class(signatures: Column, least: float = 0.8) -> Column:
    """Sets at least ``least`` alike have size classes that are equal or adjacent."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / F.log(F.lit(1 / least))).cast("int")


def fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``signatures`` (sorted hashes) and ``size_class`` to documents; a null text counts as empty."""
    return docs.withColumn("signatures", spots(F.col(text_col))).withColumn("size_class", size_class(F.col("signatures")))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the next row by descending id; the first row follows the last.

    Rows are cut into ranges of ids and ordered within each, so no task sees
    the whole table. Null ids come last, equal ids in the order of ``columns``.
    """
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = with_buckets(docs, id_col, ranges)
    order = [F.col(id_col).desc_nulls_last(), *(F.col(c).asc_nulls_first() for c in columns)]
    following = F.lead(F.struct(*columns)).over(Window.partitionBy(BUCKET).orderBy(*order))
    heads = ranged.groupBy(BUCKET).agg(F.max(id_col).alias("head_id"))
    down = Window.orderBy(F.desc(BUCKET))
    first = F.first("head_id").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = F.lead(F.lit(True)).over(down).isNull()
    after = heads.select(F.col(BUCKET).alias("before"), F.when(last, first).otherwise(F.lead("head_id").over(down)).alias("head_id"))
    # One row per range, and their number is set above, so this side stays small.
    openings = docs.join(F.broadcast(after), F.col(id_col).eqNullSafe(F.col("head_id"))).groupBy("before").agg(F.min(F.struct(*columns)).alias("opening"))
    joined = ranged.withColumn("following", following).join(F.broadcast(openings), F.col(BUCKET) == F.col("before"), "left")
    ahead = F.coalesce("following", "opening")
    return joined.withColumns({f"next_{c}": ahead[c] for c in columns}).drop(BUCKET, "before", "opening", "following")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    The edited text of a document ends in the start of the next document: of its
    characters, half, rounded down, give way to the first as many (or all) of the
    next text by descending id. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``, the last two being
    the likeness to the edited and to the next text. A null text counts as empty.
    """
    shared_dir(docs.sparkSession)
    whole = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    paired = with_next(whole, "doc_id", ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    signed = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("edited_sha256"), spots(F.col("text")).alias("own"), spots(edited).alias("edited"), spots(F.col("next_text")).alias("next"))
    return signed.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
