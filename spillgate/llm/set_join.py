"""Exact Jaccard similarity self-join with prefix filtering, using only DataFrame functions.

An item is a set identified by (`doc_id`, `part`); that key also defines which of two items is earlier.
All sets are sorted in one global order, rarest member first. Two sets that meet the threshold share a
member within their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
The join therefore operates on postings, one for each prefix member of each item:

    key             the member
    doc_id, part    the item
    size            the number of members in the item
    remaining       the number of members from this one onwards
    bits0 .. bits3  parity bitmaps of the members (Sandes et al., "Bitmap Filter"). Each member flips one
                    bit of `bits0`, and the same bit of at most one of the others, which may be null.

The filters only prune pairs that cannot match, and every reported pair is verified.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spillgate.functions.columns import hash_fraction
from spillgate.llm.classes import merge_classes, relabel
from spillgate.llm.scratch import Workspace
from spillgate.operators.joins import salted_join

ITEM_KEY = ["doc_id", "part"]
OTHER_ITEM_KEY = ["other_doc_id", "other_part"]
BITMAPS = ["bits0", "bits1", "bits2", "bits3"]
POSTING_COLUMNS = ["key", *ITEM_KEY, "size", "remaining", *BITMAPS]

FIRST_ROUND_ROWS = 8
ROUND_GROWTH = 24
PARTNERS_PER_TASK = 10_000


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so pairs exactly at the threshold are compared without rounding error."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError(
            f"a Jaccard threshold must be above 0 and at most 1, not {threshold}"
        )
    return ratio


def reaches(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    """Return whether two sets with the given overlap and sum of sizes meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= total_size.cast("long") * numerator
    )


def find_earlier_matches(
    postings: DataFrame, sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Find every item that is similar to an earlier one, and return one such match as `other_doc_id`.

    `sets` holds each item's array of distinct `members`.

    The postings of a key are used as join partners in rounds: a small hash-based sample first, then larger
    batches. An item stops probing after its first verified match. A near-duplicate group of any size thus
    costs a few pairs per item, while an unmatched item is compared with every posting of its keys.
    """
    entries, n_rounds = _assign_rounds(postings, workspace)
    probes, matches = entries.drop("turn"), []
    for round_index in range(n_rounds):
        partners = _to_partner_postings(entries.filter(col("turn") == round_index))
        if matches:
            probes = workspace.store(probes.join(matches[-1], ITEM_KEY, "left_anti"))
            posting_pairs = salted_join(
                partners, probes, ["key"], OTHER_ITEM_KEY, lane_rows=PARTNERS_PER_TASK
            )
        else:
            posting_pairs = salted_join(probes, partners, ["key"], ITEM_KEY)
        pairs = salted_join(
            workspace.store(_select_candidate_pairs(posting_pairs, threshold)),
            _with_other_prefix(sets),
            OTHER_ITEM_KEY,
            ITEM_KEY,
        )
        matches.append(workspace.store(_verify_pairs(pairs, sets, threshold)))
    return reduce(DataFrame.union, matches)


def find_links_and_classes(
    postings: DataFrame,
    sets: DataFrame,
    known_links: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return links from each `doc_id` to an earlier, similar `other_doc_id`, and the classes (connected components).

    `known_links` holds materialized links to start from. Not every similar pair becomes a link, but every
    document with an earlier match has one, and both documents of any omitted pair are in the same class.

    Partners are joined in rounds as in `find_earlier_matches`. After the first round, each key's largest class
    becomes its `lead`. A posting stops probing only once it has an earlier match and belongs to that class. Of two
    postings in different classes at least one thus keeps probing, while near duplicates avoid an all-pairs comparison.
    """
    entries, n_rounds = _assign_rounds(postings, workspace)
    round_col = col("turn")
    label_col = col("label")
    posting_pairs = salted_join(
        entries, _to_partner_postings(entries.filter(round_col == 0)), ["key"], ITEM_KEY
    )
    should_compare = _other_is_earlier() | (round_col > 0) & (
        col("doc_id") != col("other_doc_id")
    )
    links = known_links.union(
        _find_similar_pairs(
            posting_pairs.filter(should_compare), sets, threshold, workspace
        )
    )
    classes = merge_classes(None, links, workspace)
    largest_classes = None

    for round_index in range(1, n_rounds):
        if largest_classes is None:
            long_lists = entries.join(
                entries.filter(round_col > 0).select("key").distinct(),
                "key",
                "left_semi",
            )
            class_sizes = (
                relabel(long_lists.select("key", "doc_id"), "doc_id", classes)
                .groupBy("key", "doc_id")
                .count()
            )
            largest_classes = workspace.store(
                class_sizes.groupBy("key").agg(max_by("doc_id", "count").alias("lead"))
            )
            probes = salted_join(entries, largest_classes, ["key"], ITEM_KEY).select(
                *POSTING_COLUMNS, "lead"
            )
        matched = links.select("doc_id", lit(True).alias("is_matched")).distinct()
        labelled = relabel(
            relabel(probes.withColumn("label", col("doc_id")), "label", classes),
            "lead",
            classes,
        )
        labelled = labelled.drop("is_matched").join(matched, "doc_id", "left")
        is_unmatched = isnull("is_matched")
        is_outside_largest = label_col != col("lead")
        probes = workspace.store(labelled.filter(is_unmatched | is_outside_largest))

        partners = _to_partner_postings(
            entries.filter(round_col == round_index)
        ).withColumn("other_label", col("other_doc_id"))
        partners = workspace.store(relabel(partners, "other_label", classes))
        posting_pairs = salted_join(
            partners, probes, ["key"], OTHER_ITEM_KEY, lane_rows=PARTNERS_PER_TASK
        )
        should_compare = is_unmatched & _other_is_earlier() | is_outside_largest & (
            label_col != col("other_label")
        )
        new_links = _find_similar_pairs(
            posting_pairs.filter(should_compare), sets, threshold, workspace
        )
        links = links.union(new_links)
        classes = merge_classes(classes, new_links, workspace)
    return links, classes


def find_screened_matches(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Find items similar to an earlier one in the materialized output of `prefix_screen`. Items may be repeated.

    Each item is first compared with its closest partner, which resolves most near duplicates with one pair. The
    rest probe their other partners until one matches. Posting lists too long to screen are joined in rounds.
    """
    screened = candidates.filter("is_screened")
    long_lists = candidates.filter("not is_screened").select(*POSTING_COLUMNS)
    probes = screened.filter(isnotnull("distance"))
    closest = probes.groupBy(*ITEM_KEY).agg(
        F.min(struct("distance", *OTHER_ITEM_KEY)).alias("closest")
    )
    closest_pairs = closest.select(*ITEM_KEY, "closest.*").filter(_other_is_earlier())
    matched = workspace.store(
        _verify_pairs(
            closest_pairs.join(_with_other_prefix(sets).hint("merge"), OTHER_ITEM_KEY),
            sets,
            threshold,
        )
    )

    unmatched = probes.select(*POSTING_COLUMNS, "lanes").join(
        matched, ITEM_KEY, "left_anti"
    )
    results = [
        matched,
        _match_in_screened_lists(unmatched, screened, sets, threshold, workspace),
    ]
    if not long_lists.isEmpty():
        results.append(find_earlier_matches(long_lists, sets, threshold, workspace))
    return reduce(DataFrame.union, (items.select(*ITEM_KEY) for items in results))


def _assign_rounds(postings: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
    """Return the postings that share a key, each with its round as a partner (`turn`), and the number of rounds."""
    key_counts = workspace.store(postings.groupBy("key").count().filter("count > 1"))
    scaled_rank = hash_fraction(*ITEM_KEY) * col("count") / FIRST_ROUND_ROWS
    round_col = ceil(log(float(ROUND_GROWTH), greatest(scaled_rank, lit(1.0))))
    entries = workspace.store(
        salted_join(postings, key_counts, ["key"], ITEM_KEY)
        .withColumn("turn", round_col)
        .drop("count")
    )
    return entries, (entries.agg(F.max("turn")).first()[0] or 0) + 1


def _find_similar_pairs(
    posting_pairs: DataFrame, sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the similar document pairs in `posting_pairs`, with the earlier document as `other_doc_id`."""
    candidates = workspace.store(
        posting_pairs.filter(_passes_filters(threshold))
        .select(*ITEM_KEY, *OTHER_ITEM_KEY)
        .distinct()
    )
    pairs = salted_join(
        candidates, _with_other_prefix(sets), OTHER_ITEM_KEY, ITEM_KEY
    ).join(sets.hint("merge"), ITEM_KEY)
    later, earlier = (func("doc_id", "other_doc_id") for func in (greatest, least))
    return workspace.store(
        pairs.filter(_is_similar(threshold)).select(
            later.alias("doc_id"), earlier.alias("other_doc_id")
        )
    )


def _match_in_screened_lists(
    probes: DataFrame,
    screened: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return the items in `probes` that match any earlier item in their screened posting lists.

    Borderline items pass the filters against much of a near-duplicate group, so pairs are not materialized.
    Instead, the sets are shuffled into buckets (`venue`), where a semi join stops at each item's first match. A
    list's bucket is derived from the minimum hash of its probe items, so heavily overlapping lists share one, and
    a set is shuffled once per bucket rather than per key or pair. A list's partners are spread over `lanes` salts.
    """
    min_hash = F.min(xxhash64(*ITEM_KEY)).over(Window.partitionBy("key"))
    probes = workspace.store(probes.withColumn("venue", xxhash64(min_hash, "lanes")))
    buckets = probes.groupBy("key").agg(
        F.min("venue").alias("venue"), F.min("lanes").alias("lanes")
    )

    is_candidate = (
        (col("key") == col("other_key"))
        & _other_is_earlier()
        & _passes_filters(threshold)
    )
    candidates = _with_other_prefix(screened.select(*POSTING_COLUMNS)).join(
        probes.hint("shuffle_hash"), is_candidate, "left_semi"
    )
    partners = candidates.toDF(*POSTING_COLUMNS).join(
        buckets.hint("shuffle_hash"), "key"
    )

    def with_sets(postings: DataFrame, salt: Column) -> DataFrame:
        items = (
            postings.select(*ITEM_KEY, "size", *BITMAPS, "venue", "lanes")
            .repartition(*ITEM_KEY)
            .distinct()
        )
        return items.hint("shuffle_hash").join(sets, ITEM_KEY).withColumn("lane", salt)

    probe_sets = with_sets(probes, explode(sequence(lit(0), col("lanes") - 1)))
    partner_sets = _with_other_prefix(
        with_sets(partners, pmod(xxhash64(*ITEM_KEY), "lanes").cast("int"))
    )
    same_salted_bucket = (col("venue") == col("other_venue")) & (
        col("lane") == col("other_lane")
    )
    is_match = when(
        _other_is_earlier() & _may_be_similar(threshold), _is_similar(threshold)
    )
    return probe_sets.join(
        partner_sets.hint("merge"), same_salted_bucket & is_match, "left_semi"
    )


def _select_candidate_pairs(posting_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    return (
        posting_pairs.filter(_passes_filters(threshold) & _other_is_earlier())
        .select(*ITEM_KEY, *OTHER_ITEM_KEY)
        .distinct()
    )


def _other_is_earlier() -> Column:
    doc_id, part, other_doc_id, other_part = map(col, [*ITEM_KEY, *OTHER_ITEM_KEY])
    return (other_doc_id < doc_id) | (other_doc_id == doc_id) & (other_part < part)


def _passes_filters(threshold: Fraction) -> Column:
    positional_filter = reaches(
        least("remaining", "other_remaining"),
        col("size") + col("other_size"),
        threshold,
    )
    return positional_filter & _may_be_similar(threshold)


def _may_be_similar(threshold: Fraction) -> Column:
    """Build the length and bitmap filters, which do not depend on the key that two items were joined on."""
    size = col("size")
    other_size = col("other_size")
    total_size = size + other_size
    bitmap_diffs = [col(name).bitwiseXOR(col(f"other_{name}")) for name in BITMAPS]
    segment_diffs = [reduce(Column.bitwiseXOR, bitmap_diffs), *bitmap_diffs[1:]]
    min_difference = coalesce(
        sum(map(bit_count, segment_diffs)), bit_count(bitmap_diffs[0])
    )

    length_filter = reaches(least(size, other_size), total_size, threshold)
    bitmap_filter = reaches(
        shiftright(total_size - min_difference, 1), total_size, threshold
    )
    return length_filter & bitmap_filter


def _is_similar(threshold: Fraction) -> Column:
    overlap = F.size(array_intersect("members", "other_members"))
    return reaches(overlap, F.size("members") + F.size("other_members"), threshold)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the items with at least one verified match. `pairs` must already include `other_members`."""
    earliest_match = F.min(when(_is_similar(threshold), col("other_doc_id"))).alias(
        "other_doc_id"
    )
    return (
        pairs.join(sets.hint("merge"), ITEM_KEY)
        .groupBy(*ITEM_KEY)
        .agg(earliest_match)
        .filter(isnotnull("other_doc_id"))
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _to_partner_postings(postings: DataFrame) -> DataFrame:
    return _with_other_prefix(postings.select(*POSTING_COLUMNS)).withColumnRenamed(
        "other_key", "key"
    )
