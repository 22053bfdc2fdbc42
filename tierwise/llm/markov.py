"""Character Markov models of random strings and of ordinary identifiers. Only SQL functions are used."""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tierwise.functions.columns import collection_literal
from tierwise.llm.corpus import bounded_sample, bind_once, row_hash, text_or_empty

_N_CODES = 128
_SMOOTHING = 0.5
_SAMPLES_PER_DOCUMENT = 16
_PLAIN_WORD_PATTERN = "(?<![A-Za-z0-9])[A-Za-z]{2,20}(?![A-Za-z0-9])"

# Words that identifiers are often made of, and that prose may lack.
_CODE_WORDS = """
abstract access account action adapter address api application array async attribute auth backup base buffer build
cache callback check class client config connection context controller count create current data database default
delete document download element error event exception factory field file filter format function get handler header
http image index init input instance item json key length library list load local manager max message method min
module name network new number object option output package page parameter parse path process project property query
read request resource response result server service session set size source start state status stream string system
table test text thread time type update user util value version view widget window with write xml
""".split()


def _encode_transitions(token: Column) -> Column:
    """A number for each character of an ASCII token together with the one before it, the first following a space."""

    def pairs(raw: Column) -> Column:
        def code(place: Column) -> Column:
            return F.ascii(substring(raw, place, 1).cast("string"))

        return transform(
            sequence(lit(2), length(raw)),
            lambda place: code(place - 1) * _N_CODES + code(place),
        )

    return bind_once(concat(lit(" "), token).cast("binary"), pairs)


@dataclass(frozen=True)
class RandomnessModel:
    """For every transition, the log of how much likelier it is in a random string than in an identifier."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Above 0 if the random-string model explains this non-empty ASCII token better."""
        table = collection_literal(self.log_ratios, "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda total, transition: total + table[transition],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both models on all rows of ``token`` and ``is_random``.

    Rows without a label, or whose token is not visible ASCII, are ignored. Without rows every ratio is 0.
    """
    usable = samples.filter(
        col("token").rlike(r"\A[!-~]+\z") & col("is_random").isNotNull()
    )
    transitions = usable.select(
        "is_random", explode(_encode_transitions(col("token"))).alias("transition")
    )
    counts, departures = Counter(), Counter()
    for is_random, transition, count in (
        transitions.groupBy("is_random", "transition").count().collect()
    ):
        counts[is_random, transition] = count
        departures[is_random, transition // _N_CODES] += count

    def probability(is_random: bool, transition: int) -> float:
        total = departures[is_random, transition // _N_CODES] + _N_CODES * _SMOOTHING
        return (counts[is_random, transition] + _SMOOTHING) / total

    return RandomnessModel(
        [
            math.log(probability(True, own) / probability(False, own))
            for own in range(_N_CODES**2)
        ]
    )


def _random_choice(options: Column, *seed: Column) -> Column:
    return get(options, pmod(F.hash(*seed), greatest(size(options), lit(1))))


def _random_identifier(words: Column, seed: Column) -> Column:
    """Three words in one of the usual naming styles, one time in four with a number or a date."""
    capitalised = transform(words, lambda word: initcap(word))
    styles = array(
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        upper(array_join(words, "_")),
        upper(array_join(words, "")),
        array_join(capitalised, ""),
        concat(words[0], capitalised[1], capitalised[2]),
    )
    number = pmod(seed, lit(15_000)).cast("int")
    endings = array(
        (number % 100).cast("string"),
        concat(lit("_"), number.cast("string")),
        concat(lit("-"), date_add(lit("1990-01-01"), number).cast("string")),
    )
    ending = when(
        pmod(F.hash(seed), lit(4)) == 0, _random_choice(endings, seed, lit("ending"))
    )
    return concat_ws("", _random_choice(styles, seed, lit("style")), ending)


def _random_string(seed: Column) -> Column:
    """24 characters in one of the alphabets that keys are written in."""
    digits = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digits))
    base36 = concat(
        *(conv(substring(digits, start, 15), 16, 36) for start in (1, 16, 31))
    )
    alphabets = array(
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        base36,
        lower(base36),
        digits,
        upper(digits),
    )
    return substring(_random_choice(alphabets, seed, lit("alphabet")), 1, 24)


def generate_labelled_samples(docs: DataFrame, max_documents: int = 3000) -> DataFrame:
    """``token`` and ``is_random``, for a corpus that has no labelled strings of its own.

    Each of at most ``max_documents`` sampled documents gives 16 identifiers made of its words, so that the
    corpus's languages count as ordinary, and as many random strings. Common programming words add more.
    """
    own_words = regexp_extract_all(text_or_empty(), lit(_PLAIN_WORD_PATTERN), 0)
    draws = sequence(lit(1), lit(3 * _SAMPLES_PER_DOCUMENT))

    def drawn(pool: Column, key: Column) -> list[Column]:
        def with_seed(words: Column, seed: Column) -> Column:
            return transform(
                draws, lambda draw: lower(_random_choice(words, seed, draw))
            )

        return [
            key.alias("key"),
            bind_once(
                pool, lambda words: bind_once(key, lambda s: with_seed(words, s))
            ).alias("words"),
        ]

    from_corpus = bounded_sample(
        docs, max_documents, row_hash(), *drawn(own_words, row_hash())
    )
    from_code = docs.sparkSession.range(1000).select(
        drawn(collection_literal(_CODE_WORDS, "array<string>"), col("id"))
    )
    seed = xxhash64("key", "sample")
    return (
        from_corpus.union(from_code)
        .filter(col("words")[0].isNotNull())
        .withColumn("sample", explode(sequence(lit(0), lit(_SAMPLES_PER_DOCUMENT - 1))))
        .withColumn("words", F.slice("words", 3 * col("sample") + 1, 3))
        .select(
            posexplode(
                array(_random_identifier(col("words"), seed), _random_string(seed))
            ).alias("label", "token")
        )
        .select("token", (col("label") == 1).alias("is_random"))
    )
