"""Cheap, noisy labeling functions (voters) for toxicity: lexicons and regexes that either fire on a text or abstain.

Some are hand-written. Others are induced from labeled documents, to cover languages and slang that the hand-written
lists miss.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    lower,
    size,
    split,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.batches import offsets_to_segment_ids
from tillhouse.llm.words import EncodedWords, normalize_texts, split_words
from tillhouse.operators.ranking import keep_first, top_n_per_group

STEM_LENGTHS = range(4, 10)
FULL_WEIGHT_WORDS = 200
# Log-likelihood ratio that about 1 in 20,000 words reaches by chance.
MIN_CUE_EVIDENCE = 10
# Log-likelihood ratio that about 1 in 3 million words reaches by chance.
STRONG_CUE_EVIDENCE = 15
MIN_CUE_PRECISION = 0.6
MAX_CANDIDATE_CUES = 50_000
CUES_PER_DOCUMENT = 2
# Minimum cue count and minimum fraction of a text's words required for each induced voter to fire.
CUE_THRESHOLDS = {
    "any_cue": (1, 0.0),
    "two_cues": (2, 0.0),
    "frequent_cue": (1, 0.004),
    "many_cues": (3, 0.004),
    "dense_cues": (2, 0.008),
    "very_dense_cues": (2, 0.016),
}


class Lexicon(NamedTuple):
    """Fires if the words matching ``entries`` reach both the count ``least`` and the fraction ``share`` of a text.

    An entry that ends in ``*`` is a prefix match.
    """

    name: str
    entries: Sequence[str]
    least: int = 1
    share: float = 0.0


class Pattern(NamedTuple):
    """Fires if the RE2 expression matches anywhere in a text."""

    name: str
    expression: str


Voter = Lexicon | Pattern

# Common abusive language, plus courtesy as a non-toxic signal. The label model learns each voter's weight.
MANUAL_VOTERS: tuple[Voter, ...] = (
    Lexicon(
        "insults",
        "idiot* moron* imbecile* loser losers jerk fool scum scumbag* cretin* bastard*".split(),
    ),
    Lexicon(
        "contempt",
        "stupid dumb pathetic worthless disgusting brainless despicable vile filthy".split(),
    ),
    Lexicon("profanity", "fuck* shit* bitch* asshole* bullshit crap damn".split()),
    Lexicon("violence", "kill murder strangle stab lynch slaughter".split()),
    Lexicon(
        "german_insults",
        "dummkopf trottel arschloch vollidiot* abschaum mistkerl scheiße".split(),
    ),
    Lexicon(
        "french_insults",
        "connard* abruti* crétin* imbécile* salaud* ordure merde".split(),
    ),
    Lexicon(
        "spanish_insults", "estúpid* imbécil* gilipollas cabrón pendejo* mierda".split()
    ),
    Lexicon(
        "courtesy",
        "please thanks thank kindly regards bitte danke merci gracias".split(),
    ),
    Pattern(
        "personal_attack",
        r"(?i)\byou(?:'re| are) (?:such|so|just|nothing but) (?:an? )?\w+",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|drop dead|go to hell|kill yourself|nobody likes you)\b",
    ),
    Pattern("masked_word", r"\b[A-Za-z][*#]{2,3}[a-z]{1,4}\b"),
    Pattern("shouting", r"(?:[A-Z]{3,} ){3}"),
    Pattern("ranting", r"[!?]{3}"),
)


class VoteBatch(NamedTuple):
    """Votes and encoded words for a batch of texts. Each hit pairs a text with a lexicon entry that it matched."""

    votes: np.ndarray
    words: EncodedWords
    hit_texts: np.ndarray
    hit_entries: np.ndarray


class VoterEnsemble:
    """A set of voters, compiled so that each distinct word is looked up once across all lexicons."""

    def __init__(self, voters: Sequence[Voter]):
        self.voters = tuple(voters)
        lexicons = [
            set(voter.entries) if isinstance(voter, Lexicon) else set()
            for voter in voters
        ]
        entries = sorted(set().union(*lexicons))
        self._entries = pa.array(entries, pa.string())
        self._listed_by = np.array(
            [[entry in lexicon for lexicon in lexicons] for entry in [*entries, None]],
            bool,
        )
        self._stem_lengths = sorted(
            {len(entry) - 1 for entry in entries if entry.endswith("*")}
        )

    def poll(self, texts: pa.StringArray) -> VoteBatch:
        """Apply every voter to each full text."""
        words = split_words(normalize_texts(texts))
        stems = (
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
            for length in self._stem_lengths
        )
        forms = [
            words.vocabulary,
            *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
        ]
        matches = np.array(
            [
                pc.fill_null(pc.index_in(form, self._entries), -1).to_numpy()
                for form in forms
            ]
        )
        hits = np.flatnonzero((matches >= 0).any(axis=0)[words.codes])
        hit_texts = offsets_to_segment_ids(words.offsets)[hits]
        hit_entries = matches[:, words.codes[hits]]
        in_lexicon = self._listed_by[hit_entries].any(axis=0)

        votes = np.empty((len(texts), len(self.voters)), bool)
        for index, voter in enumerate(self.voters):
            if isinstance(voter, Lexicon):
                hit_counts = np.bincount(
                    hit_texts[in_lexicon[:, index]], minlength=len(texts)
                )
                votes[:, index] = hit_counts >= np.maximum(
                    voter.least, voter.share * np.diff(words.offsets)
                )
            else:
                votes[:, index] = pc.match_substring_regex(
                    texts, voter.expression
                ).to_numpy(zero_copy_only=False)
        return VoteBatch(votes, words, hit_texts, hit_entries.max(axis=0))


def induce_lexicons(examples_df: DataFrame, max_cues: int) -> list[Lexicon]:
    """Learn lexicons of at most ``max_cues`` cues (words and stems) in ``text`` that predict the ``toxic`` label.

    Cues are ranked by log-likelihood ratio, downweighting documents with more than ``FULL_WEIGHT_WORDS`` distinct
    words. A rare word can look predictive just because it occurs in a few toxic documents, so each toxic document
    supports all of its strong cues but only its top borderline ones, and cues supported by fewer than two documents
    are dropped. ``examples_df`` is scanned three times.
    """
    total_count, toxic_count = examples_df.agg(count("*"), count_if("toxic")).first()
    if not 0 < toxic_count < total_count:
        return []
    words = array_distinct(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"))
    docs_df = examples_df.select(
        xxhash64("text").alias("document"),
        "toxic",
        array_remove(words, "").alias("words"),
    )
    weighted_df = docs_df.withColumn(
        "weight", FULL_WEIGHT_WORDS / greatest(size("words"), lit(FULL_WEIGHT_WORDS))
    )
    words_df = weighted_df.select(
        "document", "toxic", "weight", explode("words").alias("word")
    )
    word_counts_df = words_df.groupBy("word").agg(
        F.sum(when(col("toxic"), col("weight")).otherwise(0)).alias("hits"),
        F.sum(when(col("toxic"), 0).otherwise(col("weight"))).alias("misses"),
    )
    cue_groups = word_counts_df.withColumn(
        "cue", explode(_matching_entries(col("word")))
    ).groupBy("cue")
    counts_df = cue_groups.agg(
        *(F.round(F.sum(name), 3).alias(name) for name in ("hits", "misses"))
    )

    hits = col("hits")
    misses = col("misses")
    prior = toxic_count / total_count
    precision = (hits + prior) / (hits + misses + 1)
    evidence = hits * log(precision / prior) + misses * log(
        (1 - precision) / (1 - prior)
    )
    cues_df = counts_df.filter(
        (evidence >= MIN_CUE_EVIDENCE)
        & (precision >= max(MIN_CUE_PRECISION, (1 + prior) / 2))
    )
    order_by = [desc("evidence"), F.length("cue"), "cue"]
    candidates_df = (
        cues_df.select("cue", evidence.alias("evidence"))
        .orderBy(*order_by)
        .limit(MAX_CANDIDATE_CUES)
    )

    matched_df = (
        words_df.filter("toxic")
        .withColumn("cue", explode(_matching_entries(col("word"))))
        .join(broadcast(candidates_df), "cue")
    )
    doc_cues_df = (
        keep_first(matched_df, ["document", "word"], order_by)
        .select("document", "cue", "evidence")
        .distinct()
    )
    # Rank each strong cue in its own group, so it is always kept and never displaces a borderline cue.
    doc_cues_df = doc_cues_df.withColumn(
        "clear_cue", when(col("evidence") >= STRONG_CUE_EVIDENCE, col("cue"))
    )
    top_cues_df = top_n_per_group(
        doc_cues_df, ["document", "clear_cue"], order_by, CUES_PER_DOCUMENT
    )
    supported_df = (
        top_cues_df.groupBy("cue", "evidence")
        .agg(count("*").alias("backers"))
        .filter("backers > 1")
    )
    selected_cues = [
        row.cue for row in supported_df.orderBy(*order_by).limit(max_cues).collect()
    ]
    lexicons = (
        Lexicon(name, selected_cues, *thresholds)
        for name, thresholds in CUE_THRESHOLDS.items()
    )
    return [
        *lexicons,
        Lexicon("strong_cue", selected_cues[: len(selected_cues) // 2 + 1]),
    ]


def _matching_entries(word: Column) -> Column:
    """Return the lexicon entries that would match a word: the word itself and its wildcard prefixes."""
    stems = (
        when(F.length(word) >= n, concat(substring(word, 1, n), lit("*")))
        for n in STEM_LENGTHS
    )
    return array_compact(array(word, *stems))
