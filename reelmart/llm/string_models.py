"""Distinguish random strings from identifiers with two character-level Markov chains, using Spark built-ins."""

import json
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.frames import bind, lot

# Characters used in keys and identifiers. State 0 represents the start of a string and any other character.
ALPHABET = string.digits + string.ascii_letters + "+/_=-"
_NUM_STATES = len(ALPHABET) + 1

# Common alphabets for generated keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
    string.ascii_letters,
)

# Words that are common in the names of variables, settings, files and links.
_CODE_WORDS = """
    abstract access account adapter address api application array async backup batch buffer builder cache callback
    check class client column command component config connection context controller count create current data
    default delete display document download element error event exception export factory field file filter format
    function get global group handler header http image index input instance interface internal item java job json
    key layout length library link list load local lock manager map maximum message method model module name network
    node number object offset option output package page parser path policy process project property provider public
    query queue reader request resource response result retry review schema search server service session set size
    source status stream string style system table task test thread timeout type update user util value version view
    width window worker zone
""".split()


def _encode_states(strings: Column) -> Column:
    return F.transform(
        F.split(strings, ""), lambda character: F.position(character, F.lit(ALPHABET))
    )


def _transition_indices(strings: Column) -> Column:
    """Map each (previous, current) character pair to its index in the flattened transition matrix."""

    def to_indices(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    return bind(_encode_states(strings), to_indices)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, strings: Column) -> Column:
        """Return each string's log-likelihood ratio (random versus identifier), in nats."""

        def sum_log_ratios(ratios: Column) -> Column:
            return F.aggregate(
                _transition_indices(strings),
                F.lit(0.0),
                lambda total, i: total + ratios[i],
            )

        # Spark constant-folds the lookup table, except for in-memory rows, where it is parsed on every use.
        return bind(
            F.from_json(F.lit(json.dumps(self.log_ratios)), "ARRAY<DOUBLE>"),
            sum_log_ratios,
        )


def train(samples: DataFrame, smoothing: float = 0.02) -> RandomnessModel:
    """Fit both chains to rows of ``sample`` and ``is_random``; rows with a null or an empty sample are ignored.

    Only transition counts are collected to the driver. Each chain is interpolated with a uniform distribution
    weighted by ``smoothing``, which bounds the contribution of a single unseen transition.
    """
    valid_samples = samples.filter("sample <> '' AND is_random IS NOT NULL")
    transitions = valid_samples.select(
        "is_random", F.explode(_transition_indices(F.col("sample"))).alias("cell")
    )
    counts = np.full((2, _NUM_STATES * _NUM_STATES), 0.1)
    for is_random, cell, count in (
        transitions.groupBy("is_random", "cell").count().collect()
    ):
        counts[int(is_random), cell] += count
    counts = counts.reshape(2, _NUM_STATES, _NUM_STATES)
    p_identifier, p_random = (1 - smoothing) * counts / counts.sum(
        axis=2, keepdims=True
    ) + smoothing / _NUM_STATES
    return RandomnessModel(
        tuple(np.log(p_random / p_identifier).round(2).ravel().tolist())
    )


def _pick_element(choices: Column, *seed: Column | str) -> Column:
    return bind(
        choices,
        lambda options: options[F.pmod(F.xxhash64(*seed), F.size(options)).cast("int")],
    )


def _pick_literal(choices: tuple[str, ...] | list[str], *seed: Column | str) -> Column:
    return _pick_element(F.split(F.lit(" ".join(choices)), " "), *seed)


def _generate_identifier(word: Column, seed: Column) -> Column:
    """Combine the word with two common code words, using a naming convention selected by the seed."""
    words = [
        _pick_literal(_CODE_WORDS, seed, F.lit(1)),
        word,
        _pick_literal(_CODE_WORDS, seed, F.lit(2)),
    ]
    number = F.pmod(F.xxhash64(seed), F.lit(10**8)).cast("string")
    styles = F.array(
        F.concat(*words),
        F.upper(F.concat(*words)),
        F.concat(words[0], *map(F.initcap, words[1:])),
        F.concat(*map(F.initcap, words), F.right(number, F.lit(1))),
        F.concat_ws("_", *words),
        F.upper(F.concat_ws("_", *words)),
        F.concat_ws("-", *words, F.left(number, F.lit(4)), F.right(number, F.lit(2))),
        F.concat_ws(
            "/", F.lit(""), words[0], number, F.concat_ws("_", *words[1:], number)
        ),
    )
    return _pick_element(styles, seed, F.lit(3))


def generate_labelled_samples(
    docs: DataFrame, text_col: str = "text", max_docs: int = 300, n_keys: int = 8000
) -> DataFrame:
    """Generate synthetic samples for ``train`` when no labelled keys are available.

    Produces ``n_keys`` random keys and as many identifiers made of common words. Additional identifiers use
    plain words from at most ``max_docs`` documents, so that the corpus's languages are not scored as random.
    """
    ids = docs.sparkSession.range(n_keys)
    alphabet = F.split(_pick_literal(_KEY_ALPHABETS, "id"), "")
    positions = F.sequence(F.lit(1), F.lit(32))
    key = bind(
        alphabet,
        lambda chars: F.array_join(
            F.transform(positions, lambda i: _pick_element(chars, "id", i)), ""
        ),
    )

    texts = docs.select(F.col(text_col).alias("text"))
    candidates = texts.filter(
        lot("text") < 2 * max_docs / max(texts.count(), 1)
    ).distinct()
    plain_words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<!\S)[a-z]{2,24}(?=\p{Punct}*(?!\S))"), 0
    )
    words = (
        candidates.orderBy(lot("text"))
        .limit(max_docs)
        .select(F.explode(plain_words).alias("word"))
        .distinct()
    )
    return (
        ids.select(key.alias("sample"), F.lit(True).alias("is_random"))
        .union(
            ids.select(
                _generate_identifier(_pick_literal(_CODE_WORDS, "id"), F.col("id")),
                F.lit(False),
            )
        )
        .union(
            words.select(
                _generate_identifier(F.col("word"), F.col("word")), F.lit(False)
            )
        )
    )
