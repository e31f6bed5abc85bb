"""Chat formatting: parse raw transcripts into turns with a hidden Markov model and apply a common chat template.

A line's hidden state is its speaker's role and whether it starts a turn. The observations are its speaker marker,
if any, whether it follows a blank line, and its shape. Viterbi decoding combines these with the role transition
probabilities, so it also recovers turns whose marker is missing or only a name, and ignores quoted markers.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    inline_outer,
    isnull,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from viewtally.llm.expressions import (
    WHITE_SPACE,
    bind_once,
    literal_map,
    null_to_empty,
    positions_where,
    running_totals,
)
from viewtally.llm.kernels.viterbi import viterbi_decode
from viewtally.llm.records import restore_input_columns, alias_input_columns
from viewtally.operators.frames import materialize, with_columns_once

# Speaker labels that transcripts use for each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "developer", "context"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "question",
        "q",
        "prompt",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
}
ROLES = tuple(ROLE_ALIASES)
_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_.-]{0,19}(?: [\p{Lu}\p{N}][\p{L}\p{N}]{0,19})?"
_TIME_PATTERN = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
# Matches "Name:", "**Name:**", "[Name]", "<Name>", "<|Name|>" or the heading "### Name", with an optional time prefix.
SPEAKER_MARKER_PATTERN = rf"^{_TIME_PATTERN}(?:{_NAME_PATTERN}:|\*\*{_NAME_PATTERN}(?::\*\*|\*\*:)|\[{_NAME_PATTERN}\]:?|<\|?{_NAME_PATTERN}\|?>|#+ {_NAME_PATTERN}(?::|$))(?: |$)"

# Prior pseudocounts for each cue a line can start with, in order: turn start after text, turn start after a blank
# line, continuation after text, continuation after a blank line.
# A role alias only starts turns of that role.
CUE_PRIORS = {
    **dict.fromkeys(ROLES, (30, 150, 1, 0.1)),
    "speaker_name": (10, 30, 1, 0.3),
    "other_label": (0.1, 2, 20, 5),
    "code": (0, 0, 50, 5),
    "blank": (0, 0, 200, 10),
    "text_among_markers": (0.1, 4, 700, 30),
    "text_without_markers": (0.1, 30, 70, 1),
}
# Prior pseudocounts for the initial role, and for transitions: a new turn of each role, or a continuation.
START_ROLE_PRIORS = (20, 75, 5)
TRANSITION_PRIORS = {
    "system": (0.1, 25, 1, 75),
    "user": (0.1, 0.5, 20, 80),
    "assistant": (0.1, 20, 0.5, 80),
}
# Line shapes: short, medium or long, each with or without a trailing question mark.
SHAPE_LENGTHS, SHAPES = (40, 200), 6
# States 0 to 2 start a turn of each role, and 3 to 5 continue it.
NUM_STATES = 2 * len(ROLES)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition counts (``moves``, initial counts in the last row) and emission counts (``cues``, ``shapes``)."""

    moves: np.ndarray
    cues: np.ndarray
    shapes: np.ndarray

    @classmethod
    def untrained(cls) -> "TranscriptModel":
        transitions = np.zeros((NUM_STATES + 1, NUM_STATES))
        cues = np.zeros((NUM_STATES, len(CUE_PRIORS), 2))
        transitions[NUM_STATES, : len(ROLES)] = START_ROLE_PRIORS
        for role_index, role in enumerate(ROLES):
            role_states = [role_index, role_index + len(ROLES)]
            transitions[np.ix_(role_states, [*range(len(ROLES)), role_states[1]])] = (
                TRANSITION_PRIORS[role]
            )
            cues[role_states] = (
                np.array(list(CUE_PRIORS.values())).reshape(-1, 2, 2).swapaxes(0, 1)
            )
            cues[
                role_index,
                [other for other in range(len(ROLES)) if other != role_index],
            ] = 0
        return cls(
            transitions,
            cues.reshape(NUM_STATES, -1) + 1e-6,
            np.full((NUM_STATES, SHAPES), 100.0),
        )

    def decode(self, symbols: str) -> Column:
        """Return the most likely state sequence, with one state per line."""
        transitions, cues, shapes = map(
            _to_log_probabilities, (self.moves, self.cues, self.shapes)
        )
        emissions = (cues[:, :, None] + shapes[:, None, :]).reshape(NUM_STATES, -1).T
        decode_udf = arrow_udf(
            lambda batch: viterbi_decode(
                batch, transitions[-1], transitions[:-1], emissions
            ),
            "array<int>",
        )
        return decode_udf(symbols)


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def fit_transcript_model(
    transcripts: DataFrame, iterations: int = 2
) -> TranscriptModel:
    """Fit the model to the ``text`` of all transcripts using unsupervised Viterbi training."""
    sequences = materialize(
        _extract_observations(transcripts.select("text")).select("symbols")
    )
    model = TranscriptModel.untrained()
    for _ in range(iterations):
        transitions = (
            sequences.withColumn("states", model.decode("symbols"))
            .select(
                inline_outer(
                    arrays_zip(array_prepend("states", NUM_STATES), "states", "symbols")
                )
            )
            .toDF("earlier", "state", "symbol")
        )
        model = TranscriptModel.untrained()
        for prev_state, state, symbol, count in (
            transitions.dropna().groupBy(*transitions.columns).count().collect()
        ):
            model.moves[prev_state, state] += count
            model.cues[state, symbol // SHAPES] += count
            model.shapes[state, symbol % SHAPES] += count
    return model


def format_chats(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Parse each row's ``text`` and add ``turns`` (``role``, ``text``), ``chat`` and ``assistant_spans`` columns.

    ``chat`` is the output of ``render_turns``, and the spans mark where to compute the training loss.
    Turns are stripped of their marker and surrounding whitespace. Null or blank text gives no turns and an empty chat.
    Rows are parsed independently, so duplicate rows get the same turns. If ``model`` is omitted, one is fitted.
    """
    model = model or fit_transcript_model(transcripts)
    observations = _extract_observations(
        transcripts.select(*alias_input_columns(transcripts), "text")
    )
    parsed = with_columns_once(
        observations.withColumn("states", model.decode("symbols")), turns=_build_turns()
    )
    turns = col("turns")
    formatted = parsed.withColumns(
        {"chat": render_turns(turns), "assistant_spans": assistant_spans(turns)}
    )
    return restore_input_columns(
        transcripts, formatted, "turns", "chat", "assistant_spans"
    )


def render_turns(turns: Column) -> Column:
    """Render each turn as ChatML: start token, role, newline, text, end token, newline.

    Special tokens inside the text are escaped to prevent token injection.
    """
    return array_join(transform(turns, _render_turn), "")


def assistant_spans(turns: Column) -> Column:
    """Return half-open code point spans of the assistant's text and end tokens in the ``render_turns`` output."""

    def to_span(turn: Column, end: Column) -> Column:
        start = end - length(_render_turn(turn)) + len(f"{TURN_START}assistant\n")
        return when(
            turn.role == "assistant",
            struct(start.alias("start"), (end - 1).alias("end")),
        )

    end_offsets = running_totals(
        transform(turns, lambda turn: length(_render_turn(turn)))
    )
    return array_compact(zip_with(turns, end_offsets, to_span))


def _render_turn(turn: Column) -> Column:
    escaped_text = replace(null_to_empty(turn.text), lit("<|im_"), lit("<| im_"))
    return concat(
        lit(TURN_START), turn.role, lit("\n"), escaped_text, lit(f"{TURN_END}\n")
    )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _extract_observations(transcripts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``lines`` and ``symbols``, each encoding a cue, a follows-blank-line flag and a shape."""
    role_by_alias = literal_map(
        {alias: i for i, role in enumerate(ROLES) for alias in ROLE_ALIASES[role]},
        "map<string, int>",
    )

    def extract_marker(line: Column) -> Column:
        def parse_marker(marker: Column) -> Column:
            role = role_by_alias[lower(regexp_extract(marker, _NAME_PATTERN, 0))]
            style = regexp_replace(marker, r"[\p{L}\p{N} :_.-]", "")
            return when(marker != "", struct(role.alias("role"), style.alias("style")))

        return bind_once(regexp_extract(line, SPEAKER_MARKER_PATTERN, 0), parse_marker)

    def encode_line(line: Column, index: Column) -> Column:
        marker = get("markers", index)
        fence_count = get("fences", index - 1)
        cue = (
            when(fence_count % 2 == 1, _cue_index("code"))
            .when(trim(line) == "", _cue_index("blank"))
            .when(isnull("model_marker"), _cue_index("text_without_markers"))
            .when(marker.isNull(), _cue_index("text_among_markers"))
            .when(marker.style != col("model_marker.style"), _cue_index("other_label"))
            .when(marker.role.isNotNull(), marker.role)
            .when(isnull("model_marker.role"), _cue_index("speaker_name"))
            .otherwise(_cue_index("other_label"))
        )
        follows_blank = trim(null_to_empty(get("lines", index - 1))) == ""
        length_bucket = sum(
            (length(line) > limit).cast("int") for limit in SHAPE_LENGTHS
        )
        return (
            (2 * cue + follows_blank.cast("int")) * SHAPES
            + 2 * length_bucket
            + line.endswith("?").cast("int")
        )

    text = _trim_whitespace(null_to_empty("text"))
    with_lines = with_columns_once(
        transcripts, lines=when(text != "", split(text, "\r?\n")).otherwise(array())
    )
    with_markers = with_columns_once(
        with_lines.drop("text"),
        markers=transform("lines", extract_marker),
        fences=_cumulative_fence_counts(),
    )
    # Infer the transcript's marker style from the first line, else the first role marker, else the first marker.
    first_role_marker = get(
        F.filter("markers", lambda marker: marker.role.isNotNull()), 0
    )
    reference_marker = coalesce(
        get("markers", 0), first_role_marker, get(array_compact("markers"), 0)
    )
    with_style = with_columns_once(with_markers, model_marker=reference_marker)
    return with_columns_once(with_style, symbols=transform("lines", encode_line)).drop(
        "markers", "fences", "model_marker"
    )


def _cumulative_fence_counts() -> Column:
    """Return the running count of code fences in ``lines``.

    A final unclosed fence is ignored, since it would cause all later turns to be treated as code.
    """

    def ignore_unclosed_fence(counts: Column) -> Column:
        return transform(
            counts, lambda count: least(count, element_at(counts, -1).bitwiseAND(-2))
        )

    fence_flags = transform(
        "lines", lambda line: line.rlike(r"^[^`]*+```[\w+-]* *$").cast("int")
    )
    return bind_once(running_totals(fence_flags), ignore_unclosed_fence)


def _cue_index(name: str) -> int:
    return list(CUE_PRIORS).index(name)


def _build_turns() -> Column:
    """Group ``lines`` into turns using the decoded ``states``."""

    def split_into_turns(turn_starts: Column) -> Column:
        def build_turn(start: Column, index: Column) -> Column:
            end = coalesce(get(turn_starts, index + 1), size("lines"))
            first_line = regexp_replace(get("lines", start), SPEAKER_MARKER_PATTERN, "")
            text = concat_ws(
                "\n", first_line, F.slice("lines", start + 2, end - start - 1)
            )
            role = get(lit(list(ROLES)), get("states", start))
            return struct(role.alias("role"), _trim_whitespace(text).alias("text"))

        return transform(turn_starts, build_turn)

    return bind_once(
        positions_where(col("states"), lambda state: state < len(ROLES)),
        split_into_turns,
    )
