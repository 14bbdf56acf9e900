"""Record linkage over spelling variants: blocking, pair scoring, representatives.

An entity is a triple (name, address, phone) compared NULL-safely. Blocks group
entities by postal code and name-length band; pairs are only formed inside a
block. Representatives are chosen by a greedy pass in a fixed priority order,
computed in rounds so that no step needs the whole graph in one task.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.functions.matching import alike, matches
from recordsmith.functions.minhash import with_buckets
from recordsmith.functions.similarity import highest_set_score, letter_counts, ratio_udf, set_form, set_form_score, sorted_text, tokens
from recordsmith.operators.components import connected_components
from recordsmith.session import cut_lineage

TRIPLE = ["business_name", "business_address", "business_phone_number"]

# Inclusive name-length bands (characters, spaces included) used for blocking.
NAME_LENGTH_BANDS = [(1, 2, 11), (2, 12, 14), (3, 15, 18), (4, 19, 23), (5, 24, 69)]

# Weights of the name, address and phone scores in the match score, in tenths,
# and the threshold the weighted score must exceed.
MATCH_WEIGHTS = (7, 2, 1)
MATCH_THRESHOLD = 75

# Block sizes above this many entities are split over several join tasks.
PAIRS_SALT_CHUNK = 2048

# Spellings of a block that are compared with as many others at once to find those that match.
MATCH_CHUNK = 4096

# Representatives: rounds before connected groups are settled whole, and the
# most edges (in both directions) of a group that one task settles.
ROUNDS = 3
GROUP_EDGES = 200_000

# Times that triples are compared to settle them by their earliest match, before pairs are stored.
PASSES = 2

# MinHash LSH for approximate candidates: character shingle length, and bands
# of rows per band (16 x 2 = 32 hash functions).
LSH_SHINGLE = 3
LSH_BANDS = 16
LSH_ROWS = 2


def distinct_entities(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols`` with their row counts (NULL equals NULL)."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))


def band_of(text: Column | str, bands=NAME_LENGTH_BANDS) -> Column:
    c = F.length(F.col(text) if isinstance(text, str) else text)
    expr = None
    for band, lo, hi in bands:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr


def assign_blocks(entities: DataFrame, key: str = "business_postal_code",
                  text: str = "business_name", allow: Sequence[str] | None = None) -> DataFrame:
    """Entities with a non-NULL (optionally allowed) block key and a length band."""
    out = entities.filter(F.col(key).isNotNull())
    if allow is not None:
        out = out.filter(F.col(key).isin(list(allow)))
    return out.withColumn("band", band_of(text)).filter(F.col("band").isNotNull())


def block_sizes(blocks: DataFrame, key: str = "business_postal_code") -> DataFrame:
    return blocks.groupBy(key, "band").agg(F.count(F.lit(1)).alias("spellings"))


def _forms(name: str, address: str, phone: str) -> Column:
    """What scoring needs of one spelling: tokens of name and address, the sorted phone, letter counts of the name."""
    return F.struct(set_form(name).alias("name"), set_form(address).alias("address"), sorted_text(phone).alias("phone"),
                    letter_counts(set_form(name)).alias("letters"))


def with_forms(entities: DataFrame) -> DataFrame:
    """Spellings with their ``forms``, so that pairs of them need not be split into tokens again."""
    return entities.withColumn("forms", _forms(*TRIPLE))


def pairs_with_forms(pairs: DataFrame) -> DataFrame:
    """Pairs with the forms of both sides; those made of spellings with forms have them already."""
    if "forms_left" in pairs.columns:
        return pairs
    sides = {f"forms_{s}": _forms(f"name_{s}", f"address_{s}", f"phone_{s}") for s in ("left", "right")}
    return pairs.withColumns(sides)


def pairs_within(groups: DataFrame, keys: Sequence[str], salt_chunk: int = PAIRS_SALT_CHUNK, tasks: int | None = None) -> DataFrame:
    """Each unordered pair of different triples sharing ``keys``: columns ``keys``, ``l``, ``r``.

    ``l`` and ``r`` are structs of the triple, and of ``forms`` if the groups
    have them, ``l < r`` (field by field, NULL smallest). The pairs are made in
    ``tasks`` tasks, or as many as Spark chooses. A group of n triples is dealt by hash into ceil(n / salt_chunk)
    parts, and every part meets every other in a cell of its own. So no task
    compares more than about ``salt_chunk`` triples with as many others, however
    large the group, and every pair is still produced exactly once.
    """
    keys = list(keys)
    left, right = _sides(groups, keys, salt_chunk)
    cell = [*keys, "_row", "_column"]
    if tasks:
        left, right = (side.repartition(tasks, *cell) for side in (left, right))
    return left.join(right, cell).filter(F.col("l") < F.col("r")).drop("_row", "_column")


def _sides(groups: DataFrame, keys: Sequence[str], salt_chunk: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join that makes pairs; each triple is sent once for every part of its group."""
    sizes = groups.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(salt_chunk))).cast("int").alias("_salts")
    )
    sized = groups.join(sizes, keys)
    v = F.struct(*[F.col(c) for c in TRIPLE], *[c for c in ("forms",) if c in groups.columns])
    own = F.pmod(F.xxhash64(*TRIPLE), F.col("_salts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    left = sized.select(*keys, v.alias("l"), own.alias("_row"), every.alias("_column"))
    return left, sized.select(*keys, v.alias("r"), every.alias("_row"), own.alias("_column"))


def flatten_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Pair structs ``l`` and ``r`` as the six name/address/phone columns of a pair row, and their forms if there are any."""
    forms = [F.col(f"{s}.forms").alias(f"forms_{name}") for s, name in (("l", "left"), ("r", "right")) if "forms" in pairs.schema[s].dataType.names]
    return pairs.select(
        key, "band",
        F.col("l.business_name").alias("name_left"),
        F.col("l.business_address").alias("address_left"),
        F.col("l.business_phone_number").alias("phone_left"),
        F.col("r.business_name").alias("name_right"),
        F.col("r.business_address").alias("address_right"),
        F.col("r.business_phone_number").alias("phone_right"), *forms,
    )


def candidate_pairs(blocks: DataFrame, key: str = "business_postal_code",
                    salt_chunk: int = PAIRS_SALT_CHUNK, tasks: int | None = None) -> DataFrame:
    """Each unordered pair of different entities in one block, smaller triple on the left."""
    return flatten_pairs(pairs_within(blocks, [key, "band"], salt_chunk, tasks), key)


def lsh_buckets(triples: DataFrame, shingle: int = LSH_SHINGLE, bands: int = LSH_BANDS, rows: int = LSH_ROWS) -> DataFrame:
    """``triples`` with the MinHash ``buckets`` of their names.

    Names are reduced to their sorted distinct normalised tokens (so word
    order, case, spacing and repeats do not matter), cut into character
    shingles and MinHashed.
    """
    name = F.array_join(F.array_sort(F.array_distinct(tokens("business_name"))), " ")
    return cut_lineage(with_buckets(triples, name, triples.columns, shingle, bands, rows))


def lsh_candidate_pairs(blocks: DataFrame, key: str = "business_postal_code",
                        shingle: int = LSH_SHINGLE, bands: int = LSH_BANDS,
                        rows: int = LSH_ROWS, tasks: int | None = None) -> DataFrame:
    """Pairs of a block whose names are likely similar, without comparing all pairs.

    Two triples become a candidate when they share a block and agree on every
    position of at least one band (see ``lsh_buckets``). A pair found in
    several bands is output once. Every output row is a pair of
    ``candidate_pairs``.
    """
    triples = lsh_buckets(numbered(blocks.select(*TRIPLE, key, "band")), shingle, bands, rows)
    return block_matches(triples, tasks or blocks.sparkSession.sparkContext.defaultParallelism, key, scored=False)


def _set_score(field: str) -> Column:
    return set_form_score(F.col(f"forms_left.{field}"), F.col(f"forms_right.{field}")).alias(f"{field}_score")


def _phone_score() -> Column:
    return ratio_udf(F.col("forms_left.phone"), F.col("forms_right.phone")).alias("phone_score")


def field_scores(pairs: DataFrame) -> DataFrame:
    """Add name and address set scores and the phone sort score (0-100 each)."""
    scored = pairs_with_forms(pairs).select("*", _set_score("name"), _set_score("address"), _phone_score())
    return scored.drop("forms_left", "forms_right")


def weighted_scores(scored: DataFrame, weights=MATCH_WEIGHTS, threshold=MATCH_THRESHOLD,
                    compat: bool = False) -> DataFrame:
    """Weighted total and match flag.

    Sums are taken in integers and divided once, so the threshold test is exact.
    When both phones are NULL the phone weight is dropped and the rest rescaled.
    A total of 100 matches, since the two spellings of a pair always differ.

    ``compat`` reproduces the legacy scoring: with both phones
    NULL the weighted sum is divided by 90 instead of 0.9 (so such pairs never
    match), and a total of exactly 100 does not match.
    """
    wn, wa, wp = weights
    both_null = F.col("phone_left").isNull() & F.col("phone_right").isNull()
    full = wn * F.col("name_score") + wa * F.col("address_score") + wp * F.col("phone_score")
    partial = wn * F.col("name_score") + wa * F.col("address_score")
    whole = wn + wa + wp
    # Divisor of the partial sum when both phones are NULL: rescaled to the
    # remaining weight, or (compat) that weight times 100, as the legacy scoring did.
    rest = (wn + wa) * (100 if compat else 1)
    total = F.when(both_null, partial / F.lit(rest)).otherwise(full / F.lit(whole))
    match = F.when(both_null, partial > threshold * rest).otherwise(full > threshold * whole)
    if compat:
        match = match & F.when(both_null, partial < 100 * rest).otherwise(full < 100 * whole)
    return scored.select("*", total.cast("double").alias("total"), match.alias("match"))


def matching_pairs(pairs: DataFrame, weights=MATCH_WEIGHTS, threshold=MATCH_THRESHOLD) -> DataFrame:
    """The pairs that match, with all their scores.

    Pairs whose name score is too low for any address and phone to make up for
    are dropped: first those whose letters show it, before anything is compared
    in Python, then by the score itself, before the other fields are scored.
    """
    wn, wa, wp = weights
    least = threshold * (wn + wa + wp) - 100 * (wa + wp)
    name = [F.col(f"forms_{side}.{form}") for form in ("name", "letters") for side in ("left", "right")]
    likely = pairs_with_forms(pairs).filter(wn * highest_set_score(*name) > least)
    named = likely.select("*", _set_score("name")).filter(wn * F.col("name_score") > least)
    scored = named.select("*", _set_score("address"), _phone_score()).drop("forms_left", "forms_right")
    return weighted_scores(scored, weights, threshold).filter("match")


def numbered(blocks: DataFrame) -> DataFrame:
    """Each triple once with its ``id``, in priority order, and its ``blocks``, an array of all other columns."""
    others = F.collect_set(F.struct(*[c for c in blocks.columns if c not in TRIPLE])).alias("blocks")
    ordered = blocks.groupBy(*TRIPLE).agg(others).orderBy(*TRIPLE)
    return cut_lineage(ordered.select(F.monotonically_increasing_id().alias("id"), *TRIPLE, "blocks"))


def _cells(triples: DataFrame, tasks: int, key: str, columns: Sequence[str], chunk: int) -> tuple[GroupedData, T.StructType]:
    """``numbered`` triples dealt out so that all that share a block meet, and the schema of the rows of one meeting.

    A block is dealt by hash into parts of about ``chunk`` triples, and every
    two parts meet in one place. ``columns`` travel with the triples.
    """
    keys = [key, "band"]
    forms = [F.array_join(set_form(c), " ") for c in TRIPLE[:2]] + [sorted_text(TRIPLE[2])]
    buckets = [c for c in ("buckets",) if c in triples.columns]
    # Where a triple is in several blocks, two of them may meet more than once.
    homes = F.when(F.size("blocks") > 1, F.transform("blocks", lambda b: F.xxhash64(b[key], b["band"]))).alias("_homes")
    rows = triples.select("id", *TRIPLE, *buckets, *[form.alias(f"_form{k}") for k, form in enumerate(forms)], homes, F.inline("blocks"))
    rows = rows.withColumn("_new", F.col("new") if "new" in rows.columns else F.lit(True)).withColumn("_home", F.xxhash64(*keys))
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).cast("int").alias("_parts"))
    own = F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int").alias("_part")
    carried = dict.fromkeys([*keys, "id", *columns, *buckets, "_form0", "_form1", "_form2", "_new", "_part"])
    dealt = rows.join(parts, keys).select("*", own, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other"))
    cells = dealt.select(*carried, F.least("_part", "_other").alias("_row"), F.greatest("_part", "_other").alias("_column"))
    cell = [*keys, "_row", "_column"]
    return cells.repartition(tasks, *cell).groupBy(*cell), cells.schema


def _matches_of(cell: pa.Table, weights: Sequence[int], threshold: int, scored: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of ``cell`` that match, the earlier triple of each pair first, and their scores if ``scored``; each pair once."""
    ids, new, part = (cell[c].to_numpy() for c in ("id", "_new", "_part"))
    row, column = cell["_row"][0].as_py(), cell["_column"][0].as_py()
    texts = [np.array(cell[f"_form{k}"].to_pylist(), dtype=object) for k in range(3)]
    buckets = "buckets" in cell.column_names
    bands = cell["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) if buckets else None
    some, others = part == row, part == column
    for one, other in [(some & new, others)] + [(some & ~new, others & new)] * (row != column):
        one, other = np.flatnonzero(one), np.flatnonzero(other)
        if not len(one) or not len(other):
            continue
        found = alike(bands[one], bands[other]) if buckets else None
        if scored:
            found = matches([t[one] for t in texts], [t[other] for t in texts], weights, threshold, found)
        for left, right, *scores in found:
            left, right = one[left], other[right]
            # Within one part, two new triples meet twice, and each meets itself.
            once = (ids[left] < ids[right]) | ~new[right] if row == column else np.full(len(left), True)
            left, right, *scores = (x[once] for x in (left, right, *scores))
            yield *np.where(ids[left] < ids[right], (left, right), (right, left)), *scores


def block_matches(triples: DataFrame, tasks: int, key: str = "business_postal_code", columns: Sequence[str] = TRIPLE,
                  weights=MATCH_WEIGHTS, threshold=MATCH_THRESHOLD, chunk: int = MATCH_CHUNK, scored: bool = True) -> DataFrame:
    """Every matching pair of ``numbered`` triples in a block, with its field scores.

    ``columns`` are returned of both triples, of the one first in order as
    ``_left``. No pair is stored or sent unless it matches: a block is dealt by
    hash into parts of about ``chunk`` triples, and every two parts are compared
    in one place. If the blocks tell which triples are ``new``, only pairs with
    a new one are compared. If triples have ``lsh_buckets``, only pairs that share
    one are; these are returned as they are, without scores, unless ``scored``.
    """
    keys, short = [key, "band"], {"business_name": "name", "business_address": "address", "business_phone_number": "phone"}
    cells, fields = _cells(triples, tasks, key, columns, chunk)
    sides = [(c, f"{short.get(c, c)}_{side}") for side in ("left", "right") for c in columns]
    schema = T.StructType([fields[c] for c in keys] + [T.StructField(name, fields[c].dataType) for c, name in sides]
                          + [T.StructField(f"{field}_score", T.IntegerType()) for field in ("name", "address", "phone") if scored])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches).combine_chunks()
        for first, second, *scores in _matches_of(cell, weights, threshold, scored):
            ends = first, second
            taken = [cell[c].take(pa.array(np.zeros(len(first), np.int64))) for c in keys]
            taken += [cell[c].take(pa.array(ends[k // len(columns)])) for k, (c, _) in enumerate(sides)]
            taken += [pa.array(x.astype(np.int32)) for x in scores]
            yield from pa.table(taken, names=schema.names).combine_chunks().to_batches()

    return cells.applyInArrow(compare, schema)


def earliest_matches(triples: DataFrame, tasks: int, key: str = "business_postal_code", weights=MATCH_WEIGHTS,
                     threshold=MATCH_THRESHOLD, chunk: int = MATCH_CHUNK) -> DataFrame:
    """``id`` of each triple that matches any other, its ``earliest`` match before it, if any, and their number ``n_earlier``.

    The pairs are those of ``block_matches``. Their number grows with the square
    of a group of similar triples; so none of them leaves the place where it is found.
    """
    cells, _ = _cells(triples, tasks, key, ["_home", "_homes"], chunk)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches).combine_chunks()
        ids, home, homes = cell["id"].to_numpy(), cell["_home"][0].as_py(), cell["_homes"].to_pylist()
        several = np.array([h is not None for h in homes])
        none = np.iinfo(np.int64).max
        earliest, n_earlier, matched = np.full(len(ids), none), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
        for first, second, *_ in _matches_of(cell, weights, threshold, True):
            np.minimum.at(earliest, second, ids[first])
            matched[first] = matched[second] = True
            # A pair that shares several blocks counts in one of them.
            counted = np.full(len(first), True)
            for k in np.flatnonzero(several[first] & several[second]):
                counted[k] = home == min(set(homes[first[k]]).intersection(homes[second[k]]))
            n_earlier += np.bincount(second[counted], minlength=len(ids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[matched]), pa.array(earliest[matched], mask=earliest[matched] == none), pa.array(n_earlier[matched])],
            names=["id", "earliest", "n_earlier"])

    found = cells.applyInArrow(compare, "id long, earliest long, n_earlier long")
    return found.groupBy("id").agg(F.min("earliest").alias("earliest"), F.sum("n_earlier").alias("n_earlier"))


def match_edges(matches: DataFrame) -> DataFrame:
    """Distinct directed edges (v, w) in both directions between matched triples."""
    left = F.struct(
        F.col("name_left").alias("business_name"),
        F.col("address_left").alias("business_address"),
        F.col("phone_left").alias("business_phone_number"),
    )
    right = F.struct(
        F.col("name_right").alias("business_name"),
        F.col("address_right").alias("business_address"),
        F.col("phone_right").alias("business_phone_number"),
    )
    # Materialised first: the mirrored copy must not score the pairs again.
    e = cut_lineage(matches.select(left.alias("v"), right.alias("w")))
    return e.unionByName(e.select(F.col("w").alias("v"), F.col("v").alias("w"))).distinct()


def match_lists(edges: DataFrame) -> DataFrame:
    """One row per triple with an edge: its sorted distinct neighbours."""
    return edges.groupBy("v").agg(F.array_sort(F.collect_set("w")).alias("neighbours")).select(
        F.col("v.business_name").alias("business_name"),
        F.col("v.business_address").alias("business_address"),
        F.col("v.business_phone_number").alias("business_phone_number"),
        "neighbours",
        F.size("neighbours").alias("n_neighbours"),
    )


def _greedy(group: pa.Table) -> pa.Table:
    """The greedy pass over all edges of a whole group: 1 for a representative, 2 for a variant."""
    # NULL first, as in Spark; numbers stand for triples in the same order.
    order = lambda triple: tuple((value is not None, value) for value in triple.values()) if isinstance(triple, dict) else triple
    triples, neighbours = {}, defaultdict(list)
    for v, w in zip(group["v"].to_pylist(), group["w"].to_pylist()):
        triples[order(v)], triples[order(w)] = v, w
        neighbours[order(v)].append(order(w))
    status: dict[tuple, int] = {}
    for v in sorted(triples):
        status[v] = 2 if any(status.get(w) == 1 for w in neighbours[v]) else 1
    return pa.table([pa.array([triples[v] for v in status], group.schema.field("v").type), pa.array(status.values(), pa.int32())],
                    names=["v", "_new"])


def _settle_groups(edges: DataFrame) -> DataFrame:
    """``v`` and ``_new`` for all triples of connected groups with at most ``GROUP_EDGES`` edges."""
    # Two triples with equal hashes only unite their groups, which changes no result.
    hashed = edges.select("v", "w", F.xxhash64("v").alias("a"), F.xxhash64("w").alias("b"))
    roots = connected_components(hashed.select("a", "b")).withColumnRenamed("node", "a")
    grouped = cut_lineage(hashed.join(roots, "a", "left").select("v", "w", F.coalesce("root", "a").alias("root")))
    small = grouped.groupBy("root").agg(F.count(F.lit(1)).alias("n")).filter(2 * F.col("n") <= GROUP_EDGES)
    schema = T.StructType([edges.schema["v"], T.StructField("_new", T.IntegerType())])
    return grouped.join(small, "root", "left_semi").groupBy("root").applyInArrow(_greedy, schema)


def select_representatives(edges: DataFrame) -> DataFrame:
    """Greedy independent set in priority order (smallest triple first), in rounds.

    Sequentially, a triple becomes a representative unless a neighbour already
    is. The same result comes from rounds: every live triple smaller than all
    its live neighbours is a representative; those and their neighbours leave
    the graph; repeat. Each round is a few joins over the live part of the
    graph and its state is checkpointed, so the plan does not grow with rounds.
    Groups of spelling variants are small and dense, so a few rounds settle
    nearly all. Long chains of matches would need about half their length;
    after every ``ROUNDS`` rounds, the sequential pass settles each connected
    group that is left, except those too large for one task. Only a triple's
    earlier neighbours decide on it, so each edge is kept in one direction;
    ``v`` and ``w`` may be triples or their numbers in priority order.
    Returns (v, is_representative) for every triple with an edge.
    """
    state = cut_lineage(edges.select("v").union(edges.select("w")).distinct().withColumn("status", F.lit(0)))
    edges = edges.select("v", "w").filter("w < v")
    # status: 0 live, 1 representative, 2 variant
    for nth in itertools.count(1):  # each round settles at least the smallest live triple
        live = state.filter(F.col("status") == 0).select("v")
        if nth > 1:  # at first, all are live
            edges = cut_lineage(
                edges.join(live, "v", "left_semi").join(live.select(F.col("v").alias("w")), "w", "left_semi")
            )
        if nth % (ROUNDS + 1) == 0 and not edges.isEmpty():
            update = _settle_groups(edges)
        else:
            chosen = live.join(edges, "v", "left_anti")
            dropped = edges.join(chosen.select(F.col("v").alias("w")), "w", "left_semi").select("v").distinct()
            update = chosen.withColumn("_new", F.lit(1)).unionByName(
                dropped.withColumn("_new", F.lit(2))
            )
        state = cut_lineage(
            state.join(update, "v", "left").select(
                "v", F.coalesce(F.col("_new"), F.col("status")).alias("status")
            )
        )
        if state.filter(F.col("status") == 0).limit(1).count() == 0:
            return state.select("v", (F.col("status") == 1).alias("is_representative"))


def first_representatives(edges: DataFrame, chosen: DataFrame, compat: bool = False) -> DataFrame:
    """``v`` and ``is_representative`` of ``chosen`` with ``rep``: itself, or its first representative neighbour in priority order.

    ``compat`` maps a variant to every representative neighbour instead (one
    row each), as the legacy rewrite did, so a variant next to two
    representatives has its rows emitted twice by ``canonicalize``.
    """
    reps = chosen.filter("is_representative").select(F.col("v").alias("w"))
    rep_edges = edges.join(reps, "w", "left_semi")
    if compat:
        first_rep = rep_edges.select("v", F.col("w").alias("rep"))
    else:
        first_rep = rep_edges.groupBy("v").agg(F.min("w").alias("rep"))
    return chosen.join(first_rep, "v", "left").select(
        "v", "is_representative",
        F.when(F.col("is_representative"), F.col("v")).otherwise(F.col("rep")).alias("rep"),
    )


def representative_map(edges: DataFrame, chosen: DataFrame, compat: bool = False) -> DataFrame:
    """Each triple with an edge and its representative (see ``first_representatives``)."""
    return first_representatives(edges, chosen, compat).select(
        F.col("v.business_name").alias("business_name"),
        F.col("v.business_address").alias("business_address"),
        F.col("v.business_phone_number").alias("business_phone_number"),
        "is_representative",
        F.col("rep.business_name").alias("rep_name"),
        F.col("rep.business_address").alias("rep_address"),
        F.col("rep.business_phone_number").alias("rep_phone"),
    )


def _named(reps: DataFrame, triples: DataFrame) -> DataFrame:
    own = triples.select(F.col("id").alias("v"), *TRIPLE)
    other = triples.select(F.col("id").alias("rep"), *[F.col(c).alias(name) for c, name in zip(TRIPLE, ("rep_name", "rep_address", "rep_phone"))])
    return reps.join(own, "v").join(other, "rep").select(*TRIPLE, "is_representative", "rep_name", "rep_address", "rep_phone")


def named_representatives(edges: DataFrame, triples: DataFrame) -> DataFrame:
    """``representative_map`` for edges between ids of ``numbered`` triples."""
    return _named(first_representatives(edges, select_representatives(edges)), triples)


def block_representatives(triples: DataFrame, tasks: Callable[[DataFrame], int], key: str = "business_postal_code",
                          chunk: int = MATCH_CHUNK) -> tuple[DataFrame, DataFrame]:
    """``representative_map`` of ``numbered`` triples without storing all matches, and their ``earliest_matches``.

    A triple with no match before it is a representative. Where the earliest
    match of a triple is one, it is the triple's representative. This settles
    most triples. Settled variants decide on no other triple, so only the rest
    are compared again, with each other and the representatives. Those still
    open after ``PASSES`` comparisons are settled by their pairs, which are few.
    ``tasks`` tells in how many tasks triples are to be compared.
    """
    matched = earliest = cut_lineage(earliest_matches(triples, tasks(triples), key, chunk=chunk))
    placed, live = matched.select(F.col("id").alias("v"), F.lit(None).cast("long").alias("rep")), triples
    for nth in range(1, PASSES + 1):
        found = placed.join(earliest.select(F.col("id").alias("v"), "earliest"), "v", "left")
        rep = F.when(F.col("earliest").isNull(), F.coalesce("rep", "v")).otherwise(F.col("rep")).alias("rep")
        found = cut_lineage(found.select("v", F.coalesce("earliest", "v").alias("earliest"), rep))
        first = found.filter("rep = v").select(F.col("v").alias("earliest"), F.col("v").alias("_first"))
        placed = cut_lineage(found.join(first, "earliest", "left").select("v", F.coalesce("rep", "_first").alias("rep")))
        state = placed.filter("rep is null or rep = v").select(F.col("v").alias("id"), F.col("rep").isNull().alias("_open"))
        live = triples.join(state, "id").withColumn("blocks", F.transform("blocks", lambda b: b.withField("new", F.col("_open")))).drop("_open")
        if nth < PASSES:
            earliest = cut_lineage(earliest_matches(live, tasks(live), key, chunk=chunk))
    pairs = block_matches(live, tasks(live), key, ["id"], chunk=chunk)
    edges = cut_lineage(pairs.select(F.col("id_right").alias("v"), F.col("id_left").alias("w")).distinct())
    later = first_representatives(edges, select_representatives(edges)).select("v", F.col("rep").alias("_later"))
    reps = placed.join(later, "v", "left").select("v", F.coalesce("rep", "_later", "v").alias("rep"))
    return _named(reps.withColumn("is_representative", F.col("rep") == F.col("v")), triples), matched


def _null_safe_on(rows: DataFrame, other: DataFrame, prefix: str) -> Column:
    cond = None
    for c in TRIPLE:
        one = rows[c].eqNullSafe(other[prefix + c])
        cond = one if cond is None else cond & one
    return cond


def variant_keys(reps: DataFrame) -> DataFrame:
    """Non-representative triples with their representative, prefixed for joining."""
    return reps.filter(~F.col("is_representative")).select(
        *[F.col(c).alias("_k_" + c) for c in TRIPLE], "rep_name", "rep_address", "rep_phone"
    )


def split_by_membership(rows: DataFrame, reps: DataFrame) -> DataFrame:
    """All rows with ``is_variant``: whether their triple is a known variant."""
    keys = variant_keys(reps).select(*["_k_" + c for c in TRIPLE]).withColumn("_hit", F.lit(True))
    joined = rows.join(keys, _null_safe_on(rows, keys, "_k_"), "left")
    return joined.select(*rows.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias("is_variant"))


def canonicalize(rows: DataFrame, reps: DataFrame, flag: str | None = None) -> DataFrame:
    """Rewrite variant rows to their representative's triple; other columns kept.

    The mapping has one row per variant triple, so the row count is unchanged.
    A representative with a NULL phone gives a NULL phone (no coalesce). With
    ``flag``, a boolean column of that name tells which rows were rewritten.
    """
    keys = variant_keys(reps).withColumn("_hit", F.lit(True))
    joined = rows.join(keys, _null_safe_on(rows, keys, "_k_"), "left")
    hit = F.col("_hit").isNotNull()
    rewritten = {
        "business_name": F.when(hit, F.col("rep_name")).otherwise(F.col("business_name")),
        "business_address": F.when(hit, F.col("rep_address")).otherwise(F.col("business_address")),
        "business_phone_number": F.when(hit, F.col("rep_phone")).otherwise(
            F.col("business_phone_number")
        ),
    }
    out = [rewritten.get(c, F.col(c)).alias(c) for c in rows.columns]
    if flag:
        out.append(hit.alias(flag))
    return joined.select(*out)
