"""Train the PII tagger on user-provided spans or on spans bootstrapped from a corpus."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, digits, hexdigits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.llm.batches import sample_rows
from rxweave.llm.pii.patterns import KINDS, Span, luhn_sum, pattern_spans
from rxweave.llm.pii.tagger import TRAINING_STEPS, Example, Tagger

# Limits on the number of training excerpts and on the characters per excerpt.
MAX_EXCERPTS = 4000
EXCERPT_CHARS = 256

# Templates per PII kind, including formats the patterns miss. None holds non-PII hard negatives.
# Placeholders: W = word, # = digit, O = octet (0-255), H = hexadecimal digit.
VALUE_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W_W##@W.W.net",
        "W.##@W#.W.com",
        "W+W@W-W.W",
        "W[at]W.com",
        "W.W [at] W [dot] org",
        "W(at)W(dot)net",
    ),
    "ip": ("O.O.O.O", "O.O.O.O", "O[.]O[.]O[.]O"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
    ),
    None: (
        "#",
        "###",
        "####",
        "#######",
        "#.#",
        "##.##",
        "#.##.#",
        "#,###,###",
        "####-##-##",
        "##.##.####",
        "##:##",
        "(####)",
        "+##%",
        "W#",
        "@W",
        "W.com",
        "HHHHHHHH",
        "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
    ),
}
_CONTEXT_TEMPLATES = (
    "{} ",
    "{} ",
    "{} ",
    "{} ",
    "{}, ",
    "{}. ",
    "{}\n",
    '"{}" ',
    "<{}> ",
    "{}! ",
)


def train_tagger(
    labelled_df: DataFrame,
    max_excerpts: int = MAX_EXCERPTS,
    steps: int = TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, an array of ``(kind, start, end)``.

    Texts are split into excerpts and at most ``max_excerpts`` are sampled, with up to half of that
    limit going to excerpts that contain a span. Null ``spans`` are treated as empty; spans that
    are incomplete or of an unknown kind are ignored.
    """
    offset = F.col("start")
    offsets = F.sequence(F.lit(0), F.length("text") - 1, F.lit(EXCERPT_CHARS))
    excerpts_df = labelled_df.filter(F.length("text") > 0).select(
        "text", "spans", F.explode(offsets).alias("start")
    )
    excerpt = F.substr("text", offset + 1, F.lit(EXCERPT_CHARS))
    clipped_spans = F.transform(
        F.filter(
            "spans", lambda span: span.kind.isin(*KINDS) & (span.start < span.end)
        ),
        lambda span: F.struct(
            span.kind.alias("kind"),
            F.greatest(span.start - offset, F.lit(0)).alias("start"),
            F.least(span.end - offset, F.length(excerpt)).alias("end"),
        ),
    )
    excerpt_spans = F.coalesce(
        F.filter(clipped_spans, lambda span: span.start < span.end), F.array()
    )
    excerpts_df = excerpts_df.select(
        excerpt.alias("text"), excerpt_spans.alias("spans")
    )
    rows = sample_rows(
        excerpts_df.filter(F.size("spans") > 0), "text", max_excerpts // 2
    ).collect()
    negatives_df = excerpts_df.filter(F.size("spans") == 0)
    rows += sample_rows(negatives_df, "text", max_excerpts - len(rows)).collect()
    return Tagger.fit(
        [(text, [Span(*span) for span in spans]) for text, spans in rows], steps
    )


def bootstrap_tagger(
    docs: DataFrame,
    max_excerpts: int = MAX_EXCERPTS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on an unlabelled corpus using weak supervision.

    One excerpt is sampled from each of up to ``max_excerpts`` documents and labelled by pattern
    matching. Synthetic values from :data:`VALUE_TEMPLATES` are then injected so that the tagger
    generalises beyond the patterns. If the corpus has no text, only synthetic values are used.
    """
    offset = F.pmod(
        F.hash("doc_id"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))
    )
    excerpt = F.substr("text", offset + 1, F.lit(EXCERPT_CHARS)).alias("text")
    sample = sample_rows(
        docs.select("doc_id", excerpt), "doc_id", max_excerpts
    ).collect()
    excerpts = [row.text for row in sample if row.text] or [""]
    rng = Random(seed)
    examples = [
        inject_synthetic_pii(rng.choice(excerpts), rng) for _ in range(max_excerpts)
    ]
    return Tagger.fit(examples, steps, seed=seed)


def inject_synthetic_pii(excerpt: str, rng: Random, num_values: int = 4) -> Example:
    """Insert ``num_values`` synthetic values between words and return the text and its spans."""
    existing_spans = pattern_spans(excerpt)
    boundaries = [0, *(match.end() for match in re.finditer(r"\s", excerpt))]
    boundaries = [
        pos
        for pos in boundaries
        if not any(span.start < pos < span.end for span in existing_spans)
    ]
    insert_positions = rng.choices(boundaries, k=num_values - 1)
    # Sometimes reuse a position to produce adjacent values, which the patterns wrongly merge.
    insert_positions = sorted(
        [*insert_positions, rng.choice([insert_positions[0], rng.choice(boundaries)])]
    )
    words = re.findall("[A-Za-z]{2,12}", excerpt)
    text, spans = "", []
    for chunk_start, chunk_end in zip(
        [0, *insert_positions], [*insert_positions, None]
    ):
        chunk, offset = excerpt[chunk_start:chunk_end], len(text) - chunk_start
        chunk_spans = (
            span
            for span in existing_spans
            if chunk_start <= span.start < chunk_start + len(chunk)
        )
        spans += [
            Span(kind, start + offset, end + offset) for kind, start, end in chunk_spans
        ]
        text += chunk
        if chunk_end is not None:
            kind, context = rng.choice([*VALUE_TEMPLATES, None]), rng.choice(
                _CONTEXT_TEMPLATES
            )
            value, start = _generate_synthetic_value(kind, words, rng), len(
                text
            ) + context.index("{")
            spans += [Span(kind, start, start + len(value))] if kind else []
            text += context.format(value)
    return text, spans


def _generate_synthetic_value(kind: str | None, words: list[str], rng: Random) -> str:
    def generate_word() -> str:
        letters = "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice([letters, rng.choice(words or [letters])])

    generators = {
        "W": generate_word,
        "#": lambda: rng.choice(digits),
        "O": lambda: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
        "H": lambda: rng.choice(hexdigits[:16]),
    }
    value = re.sub(
        "[W#OH]",
        lambda match: generators[match[0]](),
        rng.choice(VALUE_TEMPLATES[kind]),
    )
    if kind == "card":
        return value[:-1] + str(-luhn_sum(re.sub("[ -]", "", value[:-1]) + "0") % 10)
    return value
