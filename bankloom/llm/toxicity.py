"""Toxicity scoring based on abusive clauses, using a lexicon and a threshold learned from labeled documents."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    split,
    struct,
    when,
    xxhash64,
)

from bankloom.llm.clause_grammar import CUE_WORDS, ClauseGrammar, Symbol
from bankloom.llm.corpus import document_texts, map_texts, sample_per_label
from bankloom.sources.folders import materialize

# A term is either a whole word or a stem of one of these lengths followed by a wildcard that matches any suffix.
STEM_LENGTHS, STEM_MARK = (7, 6, 5, 4, 3), "*"
DEFAULT_THRESHOLD = 0.5
# Size of the context window, in words on each side.
CONTEXT_WORDS = 3
# Significance level a word must meet to count as an insult when the greedy term selection did not pick it.
MAX_P_VALUE = 1e-3

_CUES = {word: symbol for symbol, words in CUE_WORDS.items() for word in words.split()}
_SEED_INSULTS = CUE_WORDS[Symbol.INSULT].split()
_CLAUSE_END = r"[.!?;\n]+"
_TOKENS = re.compile(r"[^\W_]+(?:'(?:t|re|ll)\b)?|[\"“”„«»,:]")


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted insult terms, the clause grammar, and the evidence threshold at which a document scores 0.5."""

    insults: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(_SEED_INSULTS, 1.0)
    )
    threshold: float = DEFAULT_THRESHOLD
    grammar: ClauseGrammar = field(default_factory=ClauseGrammar)

    def _classify(self, word: str) -> tuple[Symbol, float]:
        for term in (
            word,
            *(
                word[:length] + STEM_MARK
                for length in STEM_LENGTHS
                if length < len(word)
            ),
        ):
            if term in self.insults:
                return Symbol.INSULT, self.insults[term]
        symbol = _CUES.get(word, Symbol.OTHER)
        return Symbol.OTHER if symbol == Symbol.INSULT else symbol, 1.0

    def _evidence(self, ids: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
        """Return the IDs, matched clause counts and evidence for a batch of documents.

        Clauses without an insult or a violence verb cannot match, so they are filtered out in Arrow first.
        """
        triggers = [term.removesuffix(STEM_MARK) for term in self.insults] + CUE_WORDS[
            Symbol.VIOLENCE
        ].split()
        pattern = "|".join(map(re.escape, triggers))
        texts = pc.utf8_lower(texts)
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        clauses = pc.split_pattern_regex(
            pc.replace_substring(texts.take(rows), "’", "'"), _CLAUSE_END
        )
        rows = rows.take(pc.list_parent_indices(clauses))
        clauses = clauses.flatten()
        has_trigger = pc.match_substring_regex(clauses, pattern)
        evidence = np.zeros(len(ids))
        match_counts = np.zeros(len(ids), np.int64)
        for row, clause in zip(
            rows.filter(has_trigger).to_pylist(),
            clauses.filter(has_trigger).to_pylist(),
        ):
            weight = self.grammar.weigh(
                self._classify(token[0]) for token in _TOKENS.finditer(clause)
            )
            evidence[row] += -math.expm1(-weight)
            match_counts[row] += weight > 0
        return [ids, match_counts, evidence]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, n_clauses, evidence, score`` for each document, based only on its full text.

    Each matched clause adds between 0 and 1 to the evidence. The score grows with the evidence from 0 towards 1 and
    equals 0.5 at the model's threshold. Null and empty texts score 0. See the package docstring for how irregular
    rows are handled.
    """
    scored = map_texts(
        document_texts(docs),
        model._evidence,
        "doc_id long, n_clauses long, evidence double",
        4 << 20,
    )
    return scored.withColumn(
        "score", col("evidence") / (col("evidence") + model.threshold)
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _extract_terms(train_df: DataFrame) -> DataFrame:
    """Return ``doc_id, label, term`` for each distinct word and stem in each document."""
    words = train_df.select("doc_id", "label", array_distinct(_words()).alias("words"))
    stems = [
        expr(
            f"transform(filter(words, w -> length(w) > {length}), w -> concat(left(w, {length}), '{STEM_MARK}'))"
        )
        for length in STEM_LENGTHS
    ]
    return words.select(
        "doc_id",
        "label",
        explode(array_distinct(concat("words", *stems))).alias("term"),
    )


def _select_terms(
    postings: dict[str, list[int]], precision: dict[str, float]
) -> list[str]:
    """Select terms by greedy set cover over the toxic documents, until no term covers two or more new ones.

    Every rare word in a duplicated toxic document looks toxic, but none is selected once a real insult covers it.
    """
    selected: list[str] = []
    while postings := {term: ids for term, ids in postings.items() if len(ids) >= 2}:
        selected.append(
            max(
                postings,
                key=lambda term: (
                    len(postings[term]) * precision[term] ** 4,
                    len(term),
                    term,
                ),
            )
        )
        covered = set(postings[selected[-1]])
        postings = {
            term: [doc for doc in ids if doc not in covered]
            for term, ids in postings.items()
        }
    return selected


def _count_distinct_contexts(texts: DataFrame, wanted: DataFrame) -> dict[str, int]:
    """Count the documents that use each ``wanted`` word in a unique context, which excludes duplicated text."""
    before = f"slice(words, greatest(at - {CONTEXT_WORDS}, 0) + 1, least(at, {CONTEXT_WORDS}))"
    context = f"struct(xxhash64({before}) AS before, xxhash64(slice(words, at + 2, {CONTEXT_WORDS})) AS after)"
    usages = texts.select("doc_id", _words().alias("words")).selectExpr(
        "doc_id",
        f"inline(transform(words, (term, at) -> struct(term, {context} AS sides)))",
    )
    usages = (
        usages.join(broadcast(wanted), "term")
        .groupBy("term", "doc_id")
        .agg(F.min("sides").alias("sides"))
    )
    for side in ("sides.before", "sides.after"):
        usages = (
            usages.groupBy("term", side)
            .agg(F.min("sides").alias("sides"), F.count("*").alias("n"))
            .filter("n = 1")
        )
    return dict(usages.groupBy("term").count().collect())


def _is_insignificant(n_toxic: int, n_clean: int, toxic_ratio: float) -> bool:
    """Return whether a word independent of the label could plausibly have these toxic and clean document counts."""
    return math.log(math.comb(n_toxic + n_clean, n_clean)) + n_toxic * math.log(
        toxic_ratio
    ) > math.log(MAX_P_VALUE)


def _term_weight(n_toxic: int, n_clean: float) -> float:
    """Return a term's precision, shrunk so that a rare term needs several occurrences to reach the threshold."""
    return n_toxic / (n_toxic + n_clean) * n_toxic / (n_toxic + 3)


def _learn_insult_lexicon(
    train_df: DataFrame,
    toxic_ratio: float,
    clean_weight: float,
    min_precision: float,
    lexicon_size: int,
) -> dict[str, float]:
    """Learn a weighted lexicon: terms that cover the toxic documents, plus words they use in many distinct contexts.

    ``toxic_ratio`` is the fraction of ``train_df`` that is toxic. ``clean_weight`` is the sample weight of a clean
    document relative to a toxic one.
    """
    terms = _extract_terms(train_df)
    n_toxic = count_if("label")
    n_clean = count_if(~col("label"))
    counts = terms.groupBy("term").agg(
        n_toxic.alias("toxic"),
        n_clean.alias("clean"),
        (n_toxic / (n_toxic + n_clean * clean_weight)).alias("precision"),
        bit_xor(xxhash64("doc_id")).alias("holders"),
    )
    is_seed = col("term").isin(_SEED_INSULTS)
    eligible = counts.filter(
        is_seed | ((col("toxic") >= 2) & (col("precision") >= min_precision))
    )
    # Deduplicate terms that occur in exactly the same documents, or a long duplicated text would fill the lexicon.
    longest = max_by(struct("*"), struct(F.length("term"), "term")).alias("longest")
    eligible = (
        eligible.groupBy("holders", when(is_seed, col("term")))
        .agg(longest)
        .select("longest.*")
    )
    stats = {
        row.term: row
        for row in eligible.orderBy(~is_seed, desc("toxic"), "term").take(lexicon_size)
    }
    rejected = {
        term for term, row in stats.items() if row.clean >= 5 and row.precision < 0.5
    }
    candidates = {
        term: row.precision
        for term, row in stats.items()
        if row.precision >= min_precision
    }
    wanted = train_df.sparkSession.range(1).select(
        explode(split(lit(" ".join(candidates)), " ")).alias("term")
    )
    postings = (
        terms.filter("label")
        .join(broadcast(wanted), "term")
        .groupBy("term")
        .agg(collect_list("doc_id"))
    )
    selected = [
        stats[term] for term in _select_terms(dict(postings.collect()), candidates)
    ]
    lexicon = {
        row.term: _term_weight(row.toxic, row.clean * clean_weight) for row in selected
    }
    for word, n_contexts in _count_distinct_contexts(
        train_df.filter("label"), wanted
    ).items():
        if not _is_insignificant(n_contexts, stats[word].clean, toxic_ratio):
            lexicon.setdefault(
                word, _term_weight(n_contexts, stats[word].clean * clean_weight)
            )
    return lexicon | {word: 1.0 for word in _SEED_INSULTS if word not in rejected}


def _best_threshold(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> float:
    """Return the threshold that minimizes the weighted error, breaking ties by distance to the default."""
    if is_toxic.all() or not is_toxic.any():
        return DEFAULT_THRESHOLD
    values = np.unique(evidence)
    thresholds = np.append((values[1:] + values[:-1]) / 2, DEFAULT_THRESHOLD)
    errors = [
        weights[(evidence >= threshold) != is_toxic].sum() for threshold in thresholds
    ]
    return float(
        min(
            zip(np.round(errors, 6), np.abs(thresholds - DEFAULT_THRESHOLD), thresholds)
        )[2]
    )


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 5000,
    min_precision: float = 0.8,
    lexicon_size: int = 5000,
) -> ToxicityModel:
    """Learn the insult lexicon and the threshold from a sample of at most ``docs_per_label`` documents per class.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a document with
    conflicting labels counts as toxic. A term is a candidate if at least ``min_precision`` of the documents containing
    it are toxic, and the labels can override a built-in insult. The model is sent to every task, so its terms are
    selected from the ``lexicon_size`` candidates with the highest toxic document frequency. If either class has no
    labels, the default model is returned.
    """
    labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("label"))
    )
    texts = document_texts(docs)
    labels = materialize(labels.join(texts, "doc_id", "left_semi"))
    class_counts = dict(labels.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()
    sample = sample_per_label(labels, docs_per_label)
    hinted_sample = broadcast(sample) if docs_per_label <= 500_000 else sample
    train_df = materialize(texts.join(hinted_sample, "doc_id").hint("rebalance"))
    n_sampled = {
        label: min(count, docs_per_label) for label, count in class_counts.items()
    }
    class_weights = {
        label: count / n_sampled[label] for label, count in class_counts.items()
    }

    toxic_ratio = n_sampled[True] / sum(n_sampled.values())
    clean_weight = class_weights[False] / class_weights[True]
    model = ToxicityModel(
        _learn_insult_lexicon(
            train_df, toxic_ratio, clean_weight, min_precision, lexicon_size
        )
    )
    scored = (
        score_toxicity(train_df, model)
        .join(sample, "doc_id")
        .select("evidence", "label")
        .toArrow()
    )
    is_toxic = scored["label"].to_numpy()
    weights = np.where(is_toxic, class_weights[True], class_weights[False])
    return replace(
        model,
        threshold=_best_threshold(scored["evidence"].to_numpy(), is_toxic, weights),
    )
