"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalized text.

Normalization reverses common obfuscations: case, accents, compatibility forms, homoglyphs,
leetspeak digits and symbols, and invisible characters. A symbol can be either a letter substitute
or a word boundary, so both interpretations are matched. Matches inside an exception phrase are
ignored. The summed weights are normalized by text length.
"""

import logging
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questmill.llm.batches import add_arrow_columns, chunks
from questmill.llm.steps import store, workspace
from questmill.llm.training import (
    SparseExamples,
    collect_examples,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)

logger = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 100_000
MAX_TRAINING_ENTRIES = 4_000_000

# Harmless phrases containing a word that is an insult on its own.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "fool proof",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Cyrillic and Greek letters mapped to their Latin look-alikes.
_HOMOGLYPHS = {
    **dict(
        zip("АВЕЅІЈКМНОРСТУХаеѕіјкмнорстухԁһԛԝ", "abesijkmhopctyxaesijkmhopctyxdhqw")
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "abezhikmnoptyxaeikvoptux")),
}
# Leetspeak digits mapped to letters. "1" can mean "i" or "l", so both normalize to "i".
_LEET_SUBSTITUTIONS = dict(zip("01345789l", "oieastbgi"))
# Symbols that may substitute for a letter.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
_SYMBOL_IN_WORD_PATTERN = re.compile(r"[@$]|!\w")
_TRAILING_EXCLAMATION_PATTERN = re.compile(r"(?<!!)!++(?![^ ])")
_ACCENT_PATTERN = re.compile(
    "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"
)

# Match rates are per this many words. It is also added to each text's length for smoothing.
_WORDS_PER_UNIT = 200
_COUNTING_CHUNK_BYTES = 16 << 20
_MIN_PRECISION = 0.75
_CONFIDENCE_Z = 2.58


@dataclass(frozen=True)
class Lexicon:
    """Word or phrase weights, the bias (log odds with no matches), and exception phrases."""

    weights: Mapping[str, float]
    bias: float = -3.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``n_matches`` and the distinct ``terms`` that matched.

    Terms match whole words, and overlapping matches all count. If several terms normalize to the
    same string, the last is used. A null or empty text has no matches, so it is scored on the
    lexicon's bias alone. A very long text is never split and needs about 25 times its size in
    memory.
    """

    def make_scorer() -> Callable:
        terms = list(lexicon.weights)
        weights = list(lexicon.weights.values())
        matcher = _LexiconMatcher(terms, lexicon.exceptions)

        def score_batch(texts: pa.Array) -> tuple:
            matches = [matcher.count(text) for text in texts.to_pylist()]
            weighted_sums = [
                scale * sum(weights[i] * n for i, n in counts.items())
                for counts, scale in matches
            ]
            return (
                sigmoid(lexicon.bias + np.array(weighted_sums)),
                [counts.total() for counts, _ in matches],
                [sorted(terms[index] for index in counts) for counts, _ in matches],
            )

        return score_batch

    schema = "score double, n_matches bigint, terms array<string>"
    return add_arrow_columns(docs, [F.make_valid_utf8("text")], make_scorer, schema)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_rows: int = MAX_TRAINING_ROWS,
    max_entries: int = MAX_TRAINING_ENTRIES,
) -> Lexicon:
    """Learn the weights of normalized words from ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Spark counts the words in a sample of at most ``max_rows`` full texts (see
    ``sample_labelled_documents``) and selects those that occur mostly in toxic texts. Their weights
    are then fitted on at most ``max_entries`` matches. Without labels every text scores 0.5.
    """
    with workspace(docs.sparkSession) as scratch_dir:
        sample = sample_labelled_documents(docs, labels, max_rows)
        sample = store(
            sample.withColumn("text", F.make_valid_utf8("text")), scratch_dir
        )
        evidence = dict(_rank_toxic_words(sample).collect())
        terms = list(evidence)
        logger.info("%d words enter the lexicon", len(terms))

        def make_feature_extractor() -> Callable:
            matcher = _LexiconMatcher(terms, exceptions)

            def extract_features(texts: pa.Array) -> tuple:
                matches = [matcher.count(text) for text in texts.to_pylist()]
                values = [
                    [scale * count for count in counts.values()]
                    for counts, scale in matches
                ]
                return [list(counts) for counts, _ in matches], values

            return extract_features

        sample = add_arrow_columns(
            sample,
            ["text"],
            make_feature_extractor,
            "features array<int>, values array<double>",
        )
        examples = collect_examples(sample, max_entries)
    weights, bias = _fit_weights(examples, np.array(list(evidence.values())))
    positive_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
    }
    return Lexicon(positive_weights, bias, tuple(exceptions))


class _NormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category[0] in "LMN":
            unaccented = _ACCENT_PATTERN.sub(
                "", unicodedata.normalize("NFD", character)
            )
            latin = (
                _HOMOGLYPHS.get(char, char)
                for char in _HOMOGLYPHS.get(unaccented, unaccented).lower()
            )
            self[code_point] = "".join(
                _LEET_SUBSTITUTIONS.get(letter, letter) for letter in latin
            )
        else:
            self[code_point] = (
                ""
                if category == "Cf"
                else character if character in _SYMBOL_TO_LETTER else " "
            )
        return self[code_point]

    def fold(self, text: str | None) -> str:
        """Normalize a text to letters and substitute symbols, with spaces for everything else."""
        return unicodedata.normalize("NFKC", text or "").translate(self)


def _replace_symbols_with_spaces(normalized: str) -> str:
    for symbol in _SYMBOL_TO_LETTER:
        normalized = normalized.replace(symbol, " ")
    return normalized


def _replace_symbols_with_letters(normalized: str) -> str:
    for symbol, letter in _SYMBOL_TO_LETTER.items():
        normalized = normalized.replace(symbol, letter)
    return normalized


def _join_words_with_symbols(normalized: str) -> str:
    """Join words with single spaces, keeping symbols but dropping trailing "!" as punctuation."""
    return " ".join(_TRAILING_EXCLAMATION_PATTERN.sub("", normalized).split())


class _LexiconMatcher:
    """Match terms and exception phrases using whole-word and substring automata."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._folding = _NormalizationTable()
        self._whole = ahocorasick.Automaton()
        self._anywhere = ahocorasick.Automaton()
        for index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := _replace_symbols_with_letters(
                _join_words_with_symbols(self._folding.fold(phrase))
            ):
                self._whole.add_word(f" {normalized} ", (len(normalized), index))
                self._anywhere.add_word(normalized, (len(normalized), index))
        self._whole.make_automaton()
        self._anywhere.make_automaton()

    def count(self, text: str | None) -> tuple[Counter, float]:
        """Return the match counts by term index and the length normalization factor."""
        normalized = self._folding.fold(text)
        counts = Counter()
        words = _replace_symbols_with_spaces(normalized).split()
        if len(self._whole):
            matches = self._whole.iter(f" {' '.join(words)} ")
            spans = [(end - length, end, index) for end, (length, index) in matches]
            counts.update(index for _, _, index in _exclude_exception_matches(spans))
            if _SYMBOL_IN_WORD_PATTERN.search(normalized):
                counts.update(
                    self._spelled_with_signs(
                        f" {_join_words_with_symbols(normalized)} "
                    )
                )
        return counts, _WORDS_PER_UNIT / (len(words) + _WORDS_PER_UNIT)

    def _spelled_with_signs(self, text: str) -> Iterator[int]:
        """Yield indices of terms spelled with symbols. Adjacent symbols may still delimit words."""
        without_symbols = _replace_symbols_with_spaces(text)
        matches = self._anywhere.iter(_replace_symbols_with_letters(text))
        spans = [
            (last + 1 - length, last + 1, index)
            for last, (length, index) in matches
            if without_symbols[last - length] == without_symbols[last + 1] == " "
        ]
        for start, end, index in _exclude_exception_matches(spans):
            if text[start:end] != without_symbols[start:end]:
                yield index


def _exclude_exception_matches(spans: list[tuple]) -> Iterator[tuple]:
    """Yield (start, end, index) for terms not inside an exception phrase (index ``None``)."""
    exception_end = -1
    for start, end, index in sorted(spans, key=lambda span: (span[0], -span[1])):
        if index is None:
            exception_end = max(exception_end, end)
        elif end > exception_end:
            yield start, end, index


def _rank_toxic_words(sample: DataFrame) -> DataFrame:
    """Rank words by ``evidence``, the Wilson lower bound on the toxic fraction of their texts."""
    partial_counts = sample.mapInArrow(_count_words, "word string, label int, n bigint")
    word_counts = partial_counts.groupBy("word").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("total")
    )
    toxic = F.col("toxic")
    total = F.col("total")
    z = _CONFIDENCE_Z
    margin = z * F.sqrt(toxic * (total - toxic) / total + z * z / 4)
    evidence = ((toxic + z * z / 2 - margin) / (total + z * z)).alias("evidence")
    toxic_words = word_counts.filter((toxic > 1) & (toxic >= _MIN_PRECISION * total))
    return toxic_words.select("word", evidence).orderBy(F.desc("evidence"), "word")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each normalized word by label, per chunk of texts."""
    normalizer = _NormalizationTable()
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in chunks(texts, _COUNTING_CHUNK_BYTES):
                counts = Counter()
                for text in texts[chunk].to_pylist():
                    counts.update(_word_variants(normalizer.fold(text)))
                columns = {
                    "word": pa.array(counts.keys(), pa.string()),
                    "label": np.full(len(counts), label, np.int32),
                    "n": pa.array(counts.values(), pa.int64()),
                }
                yield pa.record_batch(columns)


def _word_variants(normalized: str) -> set[str]:
    words = set(_replace_symbols_with_spaces(normalized).split())
    if _SYMBOL_IN_WORD_PATTERN.search(normalized):
        words.update(
            _replace_symbols_with_letters(_join_words_with_symbols(normalized)).split()
        )
    return words


def _fit_weights(
    examples: SparseExamples, evidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression where weight = shared coefficient * evidence + per-term offset.

    The offsets are regularized towards zero, so rare terms follow their evidence, while a term
    that only looks toxic because one toxic text was duplicated many times can lose its weight.
    """
    labels = examples.labels
    term_indices = examples.features
    row_indices = np.repeat(np.arange(len(labels)), np.diff(examples.bounds))
    values = pc.list_flatten(examples.extras["values"]).to_numpy()
    # The parameters are the bias, the shared coefficient and the per-term offsets.
    penalties = np.concatenate([[0.01, 0.01], np.ones(len(evidence))])

    def compute_weights(params: np.ndarray) -> np.ndarray:
        return params[1] * evidence + params[2:]

    def forward(params: np.ndarray) -> np.ndarray:
        weighted_values = values * compute_weights(params)[term_indices]
        return params[0] + np.bincount(row_indices, weighted_values, len(labels))

    def backward(row_grads: np.ndarray) -> np.ndarray:
        term_grads = np.bincount(
            term_indices, values * row_grads[row_indices], len(evidence)
        )
        return np.concatenate([[row_grads.sum(), term_grads @ evidence], term_grads])

    fitted_params = fit_logistic(forward, backward, labels, penalties)
    return compute_weights(fitted_params), float(fitted_params[0])
