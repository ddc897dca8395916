"""Language identification by compression with per-language dictionaries."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.words import per_text

UNDETERMINED = "und"

# Short matches and a hash chain find the syllables that tell languages apart;
# frame headers are left out, since they would blur the sizes of short texts.
_SEARCH = dict(
    strategy=zstd.STRATEGY_GREEDY, min_match=3, window_log=17, chain_log=15, hash_log=15, search_log=3,
    target_length=8, format=zstd.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
)

# A short block that hardly shrinks is stored plainly, whatever the dictionary.
# This run costs a few bytes in every language and keeps blocks compressible.
_FILLER = bytes(64)


@dataclass
class LanguageModel:
    """Raw dictionary contents by language, several for each.

    Texts are compressed in blocks of ``block_bytes``, so that the dictionary
    matters for all of a long text.  The first dictionary of each language
    decides unless the margin is under ``min_margin``, as in many texts of a few
    words; the others are then added one by one.  A text whose margin ends under
    ``reject_margin`` is in none of the languages or in several: random letters
    mostly stay below it, texts in one language hardly ever.
    """

    samples: dict[str, list[bytes]]
    min_margin: float = 0.0005
    reject_margin: float = 0.015
    block_bytes: int = 1024
    _coders: dict = field(default=None, init=False, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_coders": None}

    def _compressors(self) -> dict[str, list[zstd.ZstdCompressor]]:
        if self._coders is None:
            search, self._coders = zstd.ZstdCompressionParameters(**_SEARCH), {}
            for lang, contents in self.samples.items():
                for content in contents:
                    known = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
                    known.precompute_compress(compression_params=search)
                    coder = zstd.ZstdCompressor(dict_data=known, compression_params=search)
                    self._coders.setdefault(lang, []).append(coder)
        return self._coders

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, score, margin and whether it is rejected.

        The margin is the share by which the best language's encoding is
        smaller than the second best; the score turns the difference in bytes
        into a value from 0.5 (a tie) to 1.  A text with a margin under
        ``reject_margin`` is rejected, and its best guess kept; ties go to the language first in
        the alphabet.  Null and letterless texts are undetermined, with score 0.
        """
        if not text or not self.samples or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        data, step = text.lower().encode("utf-8", "surrogatepass"), self.block_bytes
        blocks = [data[i : i + step] + _FILLER for i in range(0, len(data), step)]
        sizes = dict.fromkeys(self.samples, 0)
        for turn in zip(*self._compressors().values()):
            for lang, coder in zip(sizes, turn):
                sizes[lang] += sum(len(coder.compress(b)) for b in blocks)
            (best, lang), (second, _) = _two_best(sizes)
            if (margin := (second - best) / second) >= self.min_margin:
                break
        return lang, 1 / (1 + math.exp((best - second) / 4)), margin, margin < self.reject_margin


def _two_best(sizes: dict[str, int]) -> list[tuple[int, str]]:
    """The two smallest sizes; one language alone wins over a text stored plainly."""
    ranked = sorted((size, lang) for lang, size in sizes.items())
    return ranked[:2] if len(ranked) > 1 else [*ranked, (2 * ranked[0][0], "")]


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    dictionary_bytes: int = 32768, dictionaries: int = 4, sample_rows: int = 1600,
) -> LanguageModel:
    """Builds the dictionaries from labelled rows.

    A bounded sample is enough, since the dictionaries have a fixed size: per
    language about ``sample_rows`` rows, chosen by a hash of the id, each giving
    at most twice its even share of the bytes.  Rows with a null or empty label
    or text teach nothing; without labelled rows every text is undetermined.
    """
    labelled = docs.where(F.length(lang_col) > 0).where(F.length(text_col) > 0)
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel({})
    order = F.xxhash64(F.col(id_col), F.lit("language sample"))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_rows / n)])
    piece = max(256, 2 * dictionary_bytes * dictionaries // sample_rows)
    chosen = labelled.where(F.pmod(order, F.lit(1_000_000)) < shares[F.col(lang_col)] * 1_000_000).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, 1, piece).alias("text"), order.alias("order")
    )
    texts: dict[str, list[str]] = {}
    for r in sorted(chosen.collect(), key=lambda r: (r.lang, r.order, r.text)):
        texts.setdefault(r.lang, []).append(r.text.lower())
    contents = lambda own: ["\n".join(own[i::dictionaries]).encode("utf-8", "surrogatepass") for i in range(dictionaries)]
    return LanguageModel({lang: [c[:dictionary_bytes] or b" " * 8 for c in contents(own)] for lang, own in texts.items()})


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with ``lang_pred``, ``score``,
    ``margin`` and ``rejected`` (undetermined, or too close to call).

    Rows are independent, so repeats and null ids are answered like any other,
    and an empty table gives an empty result.
    """
    return per_text(docs, keep, text_col, "lang_pred string, score double, margin double, rejected boolean", model.predict)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from learning to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2
