"""Byte-level BPE merges, implemented with Spark higher-order functions and a literal rank map.

A word starts as an array of bytes. Each ``aggregate`` step merges the adjacent pair of tokens with the lowest rank.
The accumulator packs each pair into one long: from high bits to low, its rank, position, left id and right id. The
array's minimum is therefore the next merge, with ties going to the leftmost pair.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_prepend,
    btrim,
    coalesce,
    concat,
    decode,
    element_at,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    lit,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from edgetally.functions.evaluation import let
from edgetally.llm.vocabulary import Vocabulary

_ID_BITS, _PLACE_BITS = 18, 8
_LEFT = _ID_BITS
_PLACE = 2 * _ID_BITS
_RANK = 2 * _ID_BITS + _PLACE_BITS
_NONE = 2**_ID_BITS - 1
"""Sentinel used as the rank of an unmergeable pair and as the padding id at both ends of a word."""

MAX_SHORT_WORD_BYTES = 2**_PLACE_BITS - 1
_WINDOW_STEP = 192
_NUM_BUCKETS = 16_381
_MAX_PRINTED_ARGUMENTS = 25


def large_literal(value: object, data_type: str) -> Column:
    """Build a multi-megabyte literal that is omitted from the query plan string. Bind it with ``let``.

    Spark renders the plan at each AQE step and retains the string on the heap long after the query. By default it
    truncates long argument lists, so the literal is placed after enough nulls to hide it, which Catalyst cannot remove.
    """
    literal = from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
    return let(
        lit(None).cast(data_type),
        lambda null: coalesce(*[null] * _MAX_PRINTED_ARGUMENTS, literal),
    )


def build_merge_tables(vocabulary: Vocabulary) -> Column:
    """Build a constant-folded struct of byte ids (``bytes``), token lengths (``sizes``) and pair ranks (``ranks``).

    Spark map lookups are linear scans, so the rank map is split into small buckets, indexed by key modulo bucket count.
    """
    if len(vocabulary.tokens) > _NONE:
        raise ValueError(f"a vocabulary can have at most {_NONE} tokens")
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                pair = ranks[token[:split]] << _LEFT | ranks[token[split:]]
                buckets[pair % _NUM_BUCKETS][pair] = rank
    byte_ids = [ranks[bytes([byte])] for byte in range(256)]
    sizes = list(map(len, vocabulary.tokens))
    tables = {"bytes": byte_ids, "sizes": sizes, "ranks": buckets}
    return large_literal(
        tables,
        "struct<bytes: array<long>, sizes: array<int>, ranks: array<map<string, long>>>",
    )


def apply_merges(word: Column, tables: Column) -> Column:
    """Return the token ids of a non-empty binary word. The tables are large, so bind them with ``let``."""

    def merge_ids(ids: Column) -> Column:
        long_word_ids = coalesce(
            _merge_in_windows(ids, tables), _merge_by_rank(ids, tables)
        )
        return when(
            size(ids) <= MAX_SHORT_WORD_BYTES, _merge_sequentially(ids, tables)
        ).otherwise(long_word_ids)

    characters = F.split(decode(word, "ISO-8859-1"), "")
    return let(
        transform(characters, lambda byte: tables["bytes"][F.ascii(byte)]), merge_ids
    ).cast("array<int>")


def _with_merge_rank(pair: Column, tables: Column) -> Column:
    rank = tables["ranks"][pair % _NUM_BUCKETS][pair.cast("string")]
    return shiftleft(coalesce(rank, lit(_NONE)), _RANK) + pair


def _adjacent_pairs(ids: Column, tables: Column) -> Column:
    def pack_pair(left: Column, right: Column) -> Column:
        return let(
            shiftleft(left, _LEFT) + coalesce(right, lit(_NONE)),
            lambda key: _with_merge_rank(key, tables),
        )

    return zip_with(array_prepend(ids, lit(_NONE).cast("long")), ids, pack_pair)


def _extract_bits(packed: Column, shift: int, bits: int = _ID_BITS) -> Column:
    return shiftright(packed, shift).bitwiseAND(2**bits - 1)


def _merge_sequentially(ids: Column, tables: Column) -> Column:
    """Apply one merge per step, looking up new ranks only for the two adjacent pairs."""

    def pack_position(pos: Column) -> Column:
        return shiftleft(pos.cast("long"), _PLACE)

    def merge(pairs: Column, best: Column, merge_pos: Column) -> Column:
        def update_pair(pair: Column, pos: Column) -> Column:
            merged_id = shiftright(best, _RANK)
            left_key = pairs[pos].bitwiseAND(_NONE << _LEFT) + merged_id
            new_key = when(pos < merge_pos, left_key).otherwise(
                shiftleft(merged_id, _LEFT) + pair.bitwiseAND(_NONE)
            )
            updated = let(
                new_key, lambda key: _with_merge_rank(key, tables)
            ) + pack_position(pos)
            return (
                when(pos > merge_pos, pair - 2**_PLACE)
                .when(pos + 1 < merge_pos, pairs[pos])
                .otherwise(updated)
            )

        return transform(F.slice(pairs, 2, 2**_PLACE_BITS), update_pair)

    def merge_step(pairs: Column, _byte: Column) -> Column:
        def try_merge(best: Column) -> Column:
            merged = let(
                _extract_bits(best, _PLACE, _PLACE_BITS).cast("int"),
                lambda pos: merge(pairs, best, pos),
            )
            return when(best < _NONE << _RANK, merged).otherwise(pairs)

        return let(array_min(pairs), try_merge)

    def extract_left_ids(pairs: Column) -> Column:
        return transform(
            F.slice(pairs, 2, 2**_PLACE_BITS), lambda pair: _extract_bits(pair, _LEFT)
        )

    initial_pairs = transform(
        _adjacent_pairs(ids, tables), lambda pair, pos: pair + pack_position(pos)
    )
    return aggregate(ids, initial_pairs, merge_step, extract_left_ids)


def _merge_in_windows(ids: Column, tables: Column) -> Column:
    """Encode a long word in linear time by encoding overlapping windows and splicing them at a common token.

    A token sequence is the BPE encoding of its bytes if the same holds for every adjacent pair, and after splicing
    each pair comes from a single window. Returns null if consecutive windows share no token, as with a repeating
    pattern. Each token is packed into one long, with its end offset in the high bits and its id in the low bits.
    """

    def encode_window(start: Column) -> Column:
        def append_token(acc: Column, token: Column) -> Column:
            end = shiftright(element_at(acc, -1), _ID_BITS) + tables["sizes"][token]
            return concat(acc, array(shiftleft(end, _ID_BITS) + token))

        tokens = let(
            F.slice(ids, start + 1, MAX_SHORT_WORD_BYTES),
            lambda window: _merge_sequentially(window, tables),
        )
        initial = array(shiftleft(start.cast("long"), _ID_BITS))
        return F.slice(
            aggregate(tokens, initial, append_token), 2, MAX_SHORT_WORD_BYTES
        )

    def splice_windows(windows: Column) -> Column:
        def splice_at(splice_points: Column) -> Column:
            def trim_window(window: Column, i: Column) -> Column:
                lower_bound = coalesce(get(splice_points, i - 1), lit(0))
                return F.filter(
                    window,
                    lambda packed: (packed > lower_bound)
                    & (packed <= splice_points[i]),
                )

            tokens = transform(
                flatten(transform(windows, trim_window)),
                lambda packed: _extract_bits(packed, 0),
            )
            return when(forall(splice_points, lambda point: point.isNotNull()), tokens)

        def find_splice_point(window: Column, i: Column) -> Column:
            return array_max(
                array_intersect(window, coalesce(get(windows, i + 1), window))
            )

        return let(transform(windows, find_splice_point), splice_at)

    last_start = size(ids) - (MAX_SHORT_WORD_BYTES - _WINDOW_STEP) - 1
    return let(
        transform(sequence(lit(0), last_start, lit(_WINDOW_STEP)), encode_window),
        splice_windows,
    )


def _merge_by_rank(ids: Column, tables: Column) -> Column:
    """Encode a long, repetitive word. Each step merges all occurrences of the lowest-ranked pair, left to right.

    Spark copies the accumulator at every step, so steps run in batches of doubling size until no merge remains.
    """

    def make_state(token_ids: Column, is_active: Column | bool) -> Column:
        return struct(token_ids.alias("ids"), lit(is_active).alias("is_open"))

    def merge_step(state: Column, _iteration: Column) -> Column:
        def try_merge(best: Column) -> Column:
            serialized = concat(
                lit("<"), array_join(state["ids"].cast("array<string>"), "><"), lit(">")
            )
            pair = format_string(
                "<%s><%s>", _extract_bits(best, _LEFT), _extract_bits(best, 0)
            )
            merged = replace(
                serialized, pair, format_string("<%s>", _extract_bits(best, _RANK))
            )
            new_ids = F.split(btrim(merged, lit("<>")), "><").cast("array<long>")
            return when(best < _NONE << _RANK, make_state(new_ids, True)).otherwise(
                make_state(state["ids"], False)
            )

        return when(
            state["is_open"],
            let(array_min(_adjacent_pairs(state["ids"], tables)), try_merge),
        ).otherwise(state)

    def run_batch(state: Column, exponent: Column) -> Column:
        steps = sequence(lit(1), F.pow(lit(2), exponent).cast("int"))
        return when(state["is_open"], aggregate(steps, state, merge_step)).otherwise(
            state
        )

    return aggregate(sequence(lit(0), lit(30)), make_state(ids, True), run_batch)["ids"]
