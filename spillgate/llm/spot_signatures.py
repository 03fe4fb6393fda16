"""Document fingerprints from spot signatures (Theobald et al., "SpotSigs"), using only DataFrame functions.

Stop words are frequent in prose and rare in menus and adverts. A signature is therefore taken at each
stop word (the anchor) and consists of that word and a short chain of the content words after it. A
document's fingerprint is its set of signatures, and documents are compared by Jaccard similarity.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spillgate.functions.columns import bind
from spillgate.llm import set_join
from spillgate.llm.joins import bloom_join
from spillgate.llm.scratch import Workspace, store
from spillgate.llm.set_join import BITMAPS
from spillgate.operators.joins import salted_join

# Articles, forms of "to be", and the most common prepositions and conjunctions in English, German, French and Spanish.
ANCHORS = tuple("""
    the a an is are was be of and to in that it for on with as by from this
    der die das den dem ein eine ist und von zu mit im auf für nicht sich
    le la les un une est de des du et que qui dans pour par sur
    el los las una es del en y por con para se
    """.split())

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = ANCHORS,
    chain: int = 3,
    distance: int = 1,
    min_run_length: int = 12,
) -> Column:
    """Return the sorted, distinct 64-bit signatures of the full text.

    Words are lower-cased runs of letters and digits. A chain takes every `distance`-th content word after its
    anchor, up to `chain` words (fewer at the end of the text). The start of the text also acts as an anchor.
    A run with no anchors gets a chain at every word if it has at least `min_run_length` words or spans the whole
    text, so that lists and other languages can still be distinguished regardless of the surrounding anchors.
    A text that is null or has no words has no signatures.
    """

    def hash_chain(anchor: Column, content_words: Column, offset: Column) -> Column:
        chain_words = (
            get(content_words, offset + (step * distance - 1))
            for step in range(1, chain + 1)
        )
        return xxhash64(anchor, *chain_words)

    def build_from_words(words: Column) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, position: when(word.isin(*anchors), position))
        )
        # The n-th anchor, at position p, is preceded by p - n content words.
        offsets = transform(anchor_positions, lambda position, n: position - n)

        def build_from_content(content_words: Column) -> Column:
            def build_from_offsets(offsets: Column) -> Column:
                anchored = transform(
                    offsets,
                    lambda offset, n: hash_chain(
                        get(words, offset + n), content_words, offset
                    ),
                )
                starts = _unanchored_starts(
                    offsets,
                    F.size(content_words),
                    least(F.size(words), lit(min_run_length)),
                )
                return concat(
                    anchored,
                    transform(
                        starts, lambda start: hash_chain(lit(""), content_words, start)
                    ),
                )

            return bind(offsets, build_from_offsets)

        return bind(
            F.filter(words, lambda word: ~word.isin(*anchors)), build_from_content
        )

    words = array_remove(split(lower(coalesce(text, lit(""))), _WORD_SEPARATOR), "")
    return sort_array(array_distinct(bind(words, build_from_words)))


def fingerprint(signatures: Column) -> Column:
    """Return a hex digest that uniquely identifies a set of signatures."""
    return sha2(signatures.cast("string"), 256)


def jaccard_similarity(
    signatures: Column, other_signatures: Column, at_least: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below `at_least`. Two empty sets give 1.

    The intersection is skipped when the set sizes alone rule out reaching `at_least`.
    """
    size = F.size(signatures)
    other_size = F.size(other_signatures)
    min_size = least(size, other_size)
    max_size = greatest(size, other_size)

    def compute_jaccard(overlap: Column) -> Column:
        similarity = overlap / (size + other_size - overlap)
        return when(similarity >= at_least, similarity).otherwise(0.0)

    score = bind(F.size(array_intersect(signatures, other_signatures)), compute_jaccard)
    return (
        when(max_size == 0, 1.0)
        .when(min_size / max_size < at_least, 0.0)
        .otherwise(score)
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a length partition, such that similar sets fall in the same or adjacent partitions."""
    return floor(log(1.001 / threshold, size))


def fingerprint_documents(docs: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `signatures` and `fingerprint` for every row. `options` are passed to `spot_signatures`."""
    with_signatures = docs.select(
        "doc_id", spot_signatures(col("text"), **options).alias("signatures")
    )
    return with_signatures.withColumn("fingerprint", fingerprint(col("signatures")))


def find_duplicates(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each `doc_id` at least `threshold` similar to an earlier document, with one such match as `duplicate_of`.

    These are the rows of `duplicate_classes` with a non-null `duplicate_of`.
    """
    return duplicate_classes(fingerprints, threshold).filter(isnotnull("duplicate_of"))


def duplicate_classes(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each `doc_id` at least `threshold` similar to another document, with `duplicate_of` and `class_id`.

    `class_id` is the smallest id in the connected component of matches. `duplicate_of` is an earlier match, not
    necessarily the earliest, or null if there is none.

    `fingerprints` is a materialized table with the columns of `fingerprint_documents`. The search is exact.
    Documents are compared only if they are in the same or adjacent length partitions and share one of their
    rarest signatures, and only pairs that pass the `set_join` filters are intersected.

    Documents without signatures are duplicates of each other. Rows with a null id are ignored, and rows
    with the same id count as one document.
    """
    ratio = set_join.as_fraction(threshold)
    docs = fingerprints.select("doc_id", "signatures", "fingerprint").filter(
        isnotnull("doc_id")
    )
    with Workspace() as workspace:
        canonical_ids = workspace.store(
            docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        prefixes = workspace.store(
            _find_shared_prefixes(docs, canonical_ids, ratio, workspace)
        )
        sets = workspace.store(_build_signature_sets(docs, prefixes, workspace))
        postings = workspace.store(_build_postings(prefixes, sets, threshold))
        exact_duplicates = salted_join(
            docs.drop("signatures"), canonical_ids, ["fingerprint"], ["doc_id"]
        ).filter("first < doc_id")
        known_links = workspace.store(
            exact_duplicates.select("doc_id", col("first").alias("other_doc_id"))
        )
        links, classes = set_join.find_links_and_classes(
            postings, sets.drop(*BITMAPS), known_links, ratio, workspace
        )
        matches = links.groupBy("doc_id").agg(
            F.min("other_doc_id").alias("duplicate_of")
        )
        class_ids = classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
        with_class_id = salted_join(classes, class_ids, ["label"], ["doc_id"])
        return store(
            with_class_id.join(matches, "doc_id", "left").select(
                "doc_id", "duplicate_of", "class_id"
            )
        )


def _unanchored_starts(
    offsets: Column, n_content_words: Column, min_run_length: Column
) -> Column:
    """Return the positions of the first content word and of all words in long runs. Anchors split runs at `offsets`."""

    def expand_long_run(start: Column, end: Column) -> Column:
        return when(
            (end > start) & (end - start >= min_run_length), sequence(start, end - 1)
        )

    runs = zip_with(
        concat(lit([0]), offsets),
        concat(offsets, array(n_content_words)),
        expand_long_run,
    )
    return concat(
        array_repeat(lit(0), least(n_content_words, lit(1))),
        flatten(array_compact(runs)),
    )


def _find_shared_prefixes(
    docs: DataFrame, canonical_ids: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the prefix signatures of each distinct set that also occur in another document.

    Signatures that occur only once are the rarest, and fill the entire prefix of most documents.
    """
    entries = docs.select(
        "doc_id",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = workspace.store(
        entries.groupBy("signature").count().filter("count > 1")
    )
    entries = workspace.store(
        bloom_join(entries, shared_signatures, "signature", "inner")
    )
    distinct_entries = entries.join(
        canonical_ids.select(col("first").alias("doc_id")), "doc_id", "left_semi"
    ).distinct()
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "signature")
    ranked = distinct_entries.withColumn(
        "remaining", row_number().over(frequency_window)
    )
    in_prefix = set_join.reaches(
        col("remaining"), col("size") + col("remaining"), threshold
    )
    return ranked.filter(in_prefix).drop("count")


def _build_signature_sets(
    docs: DataFrame, prefixes: DataFrame, workspace: Workspace
) -> DataFrame:
    def build_bitmap(index: int) -> Column:
        def flip_bit(bits: Column, member: Column) -> Column:
            mask = call_function(
                "shiftleft", lit(1).cast("long"), pmod(member, 64).cast("int")
            )
            in_bitmap = pmod(shiftright(member, 6), 4) == index if index else lit(True)
            return when(in_bitmap, bits.bitwiseXOR(mask)).otherwise(bits)

        return aggregate("signatures", lit(0).cast("long"), flip_bit).alias(
            BITMAPS[index]
        )

    candidate_ids = workspace.store(prefixes.select("doc_id").distinct())
    sets = bloom_join(
        docs.select("doc_id", "signatures"), candidate_ids, "doc_id", "inner"
    ).distinct()
    members = col("signatures").alias("members")
    return sets.select(
        "doc_id", lit(0).alias("part"), members, *map(build_bitmap, range(len(BITMAPS)))
    )


def _build_postings(
    prefixes: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Build an inverted index per length partition, each also covering the sets of the partition below."""
    partition = length_partition(col("size"), threshold)
    partitioned = prefixes.join(sets.drop("members"), "doc_id").withColumn(
        "partition", explode(array(partition, partition + 1))
    )
    return partitioned.withColumn("key", xxhash64("partition", "signature")).drop(
        "partition", "signature"
    )
