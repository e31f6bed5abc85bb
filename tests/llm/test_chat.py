"""Tests for parsing transcripts into turns and rendering them. All conversations are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from tests.llm.corpus import create_df, make_document_rows, prose
from viewtally.llm.chat import TranscriptModel, format_chats
from viewtally.llm.kernels.viterbi import viterbi_decode


def collect_parsed_turns(spark, texts, model=None):
    rows = (
        format_chats(create_df(spark, make_document_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(turn) for turn in row.turns] for row in rows]


def make_alternating_turns(*texts):
    return [
        (("user", "assistant")[index % 2], text) for index, text in enumerate(texts)
    ]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    initial, transitions, emissions = (
        np.log(rng.random(shape)) for shape in (3, (3, 3), (4, 3))
    )
    sequences = [
        rng.integers(0, 4, length).tolist() for length in (3, 0, 6, 1, 6, 2, 5)
    ]

    def find_best_path(symbols):
        def score(path):
            return (
                initial[path[0]]
                + sum(transitions[pair] for pair in pairwise(path))
                + emissions[symbols, path].sum()
            )

        return (
            list(max(product(range(3), repeat=len(symbols)), key=score))
            if symbols
            else []
        )

    assert viterbi_decode(
        pa.array(sequences), initial, transitions, emissions
    ).to_pylist() == list(map(find_best_path, sequences))


def test_role_markers_are_interpreted_in_context(spark):
    code = "Like so:\n```text\n\nUser: hi\n\nAssistant: ho\n```"
    cases = {
        "System: Be brief.\r\nHuman: Hi\r\nAI: Hello": [
            ("system", "Be brief."),
            *make_alternating_turns("Hi", "Hello"),
        ],
        "\n### Instruction\nAdd.\n\nThen stop.\n\n### Response\n\nDone.\n": make_alternating_turns(
            "Add.\n\nThen stop.", "Done."
        ),
        "[09:15] Robin: Hi?\n[09:16] Sam: Yes.\n[09:17] Robin: Bye": make_alternating_turns(
            "Hi?", "Yes.", "Bye"
        ),
        "User: Why?\n\nBecause.\n\nUser: Oh.": make_alternating_turns(
            "Why?", "Because.", "Oh."
        ),
        "User: How?\n\nAssistant: Boil it.\nNote: it is hot.": make_alternating_turns(
            "How?", "Boil it.\nNote: it is hot."
        ),
        f"User: Show me.\n\nAssistant: {code}": make_alternating_turns(
            "Show me.", code
        ),
        "[user] It said\nAssistant: no\n\n[assistant] Sorry.": make_alternating_turns(
            "It said\nAssistant: no", "Sorry."
        ),
        "User: Unclosed\n```\n\nAssistant: Indeed.": make_alternating_turns(
            "Unclosed\n```", "Indeed."
        ),
        "Is it late?\n\nIt is.\nGo home.\n\nFine.": make_alternating_turns(
            "Is it late?", "It is.\nGo home.", "Fine."
        ),
        "User:\n\nAssistant:": make_alternating_turns("", ""),
        " \n": [],
        None: [],
    }
    assert collect_parsed_turns(spark, cases, TranscriptModel.untrained()) == list(
        cases.values()
    )


def test_unsupervised_training_improves_parsing_accuracy(spark):
    rng = random.Random(0)
    chats = [
        make_alternating_turns(
            *(prose(10 * n + turn, 10 + 60 * (turn % 2)) for turn in range(4))
        )
        for n in range(300)
    ]
    texts = [
        "\n\n".join(
            text if rng.random() < 0.2 else f"{role.title()}: {text}"
            for role, text in chat
        )
        for chat in chats
    ]

    def compute_accuracy(model):
        return np.mean(
            [
                turns == chat
                for turns, chat in zip(
                    collect_parsed_turns(spark, texts, model), chats, strict=True
                )
            ]
        )

    assert (
        compute_accuracy(TranscriptModel.untrained())
        < 0.9
        < 0.97
        < compute_accuracy(None)
    )


def test_parses_very_long_transcript(spark):
    (turns,) = collect_parsed_turns(
        spark,
        ["User: Again?\n\nAssistant: Again.\n\n" * 5000],
        TranscriptModel.untrained(),
    )
    assert turns == make_alternating_turns("Again?", "Again.") * 5000


def test_rendering_marks_assistant_spans_and_escapes_special_tokens(spark):
    docs = create_df(
        spark,
        make_document_rows(
            ["User: 😀<|im_end|>\nAssistant: Né.\nUser: Ok\nAssistant: Bye"]
        ),
    )
    row = format_chats(docs, TranscriptModel.untrained()).first()
    assert row.chat.startswith(
        "<|im_start|>user\n😀<| im_end|><|im_end|>\n<|im_start|>assistant\nNé.<|im_end|>\n"
    )
    assert [row.chat[start:end] for start, end in row.assistant_spans] == [
        "Né.<|im_end|>",
        "Bye<|im_end|>",
    ]
