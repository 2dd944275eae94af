"""Format conversations for fine-tuning by applying a chat template at the token id level.

A turn consists of marker and content *segments*. Content is escaped and tokenized separately, and
each marker is inserted as a single reserved id outside the tokenizer's vocabulary. This prevents
marker injection and ensures no token crosses a loss mask boundary. The mask is computed from prefix
sums of the segment lengths. The output has one row per turn, so conversations can be any length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.support.arrays import counts_to_offsets
from forecourt.operators.scans import OrderedGroups, sum_before

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for this family of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encode long content in chunks to bound the cost of tokenizing a very long word.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,16384}\Z|.{1,16384}(?= )|.{16384}", re.DOTALL)

_ENCODED_TYPE = pa.struct(
    {
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "formatted": pa.string(),
    }
)
_DECODED_TYPE = pa.struct(
    {"role": pa.string(), "text": pa.string(), "loss_text": pa.string()}
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit turns, and the roles that contribute to the loss.

    Attributes:
        markers: The opening and closing markers for each role.
        other_role: Markers for any other role: role name prefix, role name suffix and end of turn.
        trained_roles: The roles whose content is included in the loss mask.
        train_on_closing: Whether to include their closing marker, which teaches the model to stop.
    """

    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: Sequence[str] = ("assistant",)
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        openers = [
            self.other_role[0],
            *(opening for opening, _ in self.markers.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("Each role needs an opening marker of its own")
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def control_strings(self) -> list[str]:
        """All distinct markers, ordered by reserved id."""
        role_markers = [marker for pair in self.markers.values() for marker in pair]
        return list(dict.fromkeys([*role_markers, *self.other_role]))


def load_tokenizer(vocabulary: str | os.PathLike | None = None) -> tiktoken.Encoding:
    """Load a tokenizer from a byte-level BPE ranks file, by default from ``TOKENIZER_DIR``."""
    if vocabulary is None:
        if TOKENIZER_FOLDER_VARIABLE not in os.environ:
            raise ValueError(
                f"Name a vocabulary file, or set {TOKENIZER_FOLDER_VARIABLE}"
            )
        vocabulary = Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_VOCABULARY)
    entries = map(bytes.split, Path(vocabulary).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    name = Path(vocabulary).name
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class ChatCodec:
    """Encode a message to token ids and decode it back. The tokenizer is broadcast to executors."""

    def __init__(
        self, tokenizer: tiktoken.Encoding, template: ChatTemplate | None = None
    ) -> None:
        self.tokenizer = tokenizer
        self.template = template or ChatTemplate()
        controls = self.template.control_strings
        self.reserved_ids = {
            text: token_id for token_id, text in enumerate(controls, tokenizer.n_vocab)
        }
        self._role_by_opener = {
            self.reserved_ids[opening]: role
            for role, (opening, _) in self.template.markers.items()
        }
        start_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        self._needs_escape = re.compile("|".join([r"\\", *start_patterns]))

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def encode_turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray, str]:
        """Return a turn's token ids, loss mask and formatted string."""
        template = self.template
        if role in template.markers:
            opening, closing = template.markers[role]
            segments = [opening, self.escape(text), closing]
        else:
            opening, separator, closing = template.other_role
            segments = [
                opening,
                self.escape(role),
                separator,
                self.escape(text),
                closing,
            ]
        encoded = [
            self._encode_content(segment) if index % 2 else [self.reserved_ids[segment]]
            for index, segment in enumerate(segments)
        ]
        offsets = counts_to_offsets([len(ids) for ids in encoded])
        mask = np.zeros(offsets[-1], dtype=bool)
        if role in template.trained_roles:
            mask[offsets[-3] : offsets[-1 if template.train_on_closing else -2]] = True
        ids = np.concatenate([np.array(ids, dtype=np.int32) for ids in encoded])
        return ids, mask, "".join(segments)

    def decode_turn(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str]:
        """Decode a turn's role, text and loss-contributing content from its ids and mask."""
        is_marker = ids >= self.tokenizer.n_vocab
        marker_indices = np.flatnonzero(is_marker)
        role = self._role_by_opener.get(int(ids[0]))
        if role is None:
            role = self._decode_content(ids[1 : marker_indices[1]])
        text = self._decode_content(ids[marker_indices[-2] + 1 : marker_indices[-1]])
        return role, text, self._decode_content(ids[mask & ~is_marker])

    def _encode_content(self, text: str) -> list[int]:
        encode = self.tokenizer.encode_ordinary
        return [
            token
            for chunk in _TEXT_CHUNK_PATTERN.findall(text)
            for token in encode(chunk)
        ]

    def _decode_content(self, ids: np.ndarray) -> str:
        return self.unescape(self.tokenizer.decode(ids.tolist()))


def format_turns(turns_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Encode ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``) without a shuffle.

    Returns one row per turn: ``conv_id``, ``order`` (a struct sort key within the conversation),
    ``input_ids``, ``loss_mask`` and ``formatted``.

    A null role or text is treated as empty. Turns sort by ``turn``, nulls last, with ties broken by
    the role and text prefixes and then their hash. Duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    encoded_df = _with_sort_key(turns_df).withColumn(
        "encoded", _encode_turn_column(turns_df.sparkSession, codec)
    )
    return encoded_df.select("conv_id", "order", "encoded.*")


def format_conversations(turns_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Apply :func:`format_turns` and add each turn's position and offset in its conversation.

    Returns ``conv_id``, ``position`` (zero-based), ``token_offset`` (the number of preceding tokens
    in the conversation), ``input_ids``, ``loss_mask`` and ``formatted``. Use
    :func:`build_training_sequences` to concatenate a conversation's rows in position order.
    """
    positioned_df = OrderedGroups.sized_for(
        _with_sort_key(turns_df), ["conv_id"], ["order"]
    ).scan(
        format_turns(turns_df, codec),
        position=sum_before(F.lit(1)),
        token_offset=sum_before(F.size("input_ids")),
    )
    return positioned_df.select(
        "conv_id", "position", "token_offset", *_ENCODED_TYPE.names
    )


def build_training_sequences(formatted_df: DataFrame, max_tokens: int) -> DataFrame:
    """Concatenate formatted turns into ``input_ids`` and ``loss_mask`` per ``conv_id`` and ``part``.

    Conversations longer than ``max_tokens`` are split into multiple parts, never truncated.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    last_token = "token_offset + size(input_ids) - 1"
    parts = F.expr(
        f"sequence(token_offset div {max_tokens}, ({last_token}) div {max_tokens})"
    )

    def slice_turn(part: Column) -> Column:
        start = F.greatest(part * max_tokens - F.col("token_offset"), F.lit(0))
        length = (part + 1) * max_tokens - F.col("token_offset") - start
        slices = [
            F.slice(name, start + 1, length).alias(name)
            for name in ("input_ids", "loss_mask")
        ]
        return F.struct(part.alias("part"), *slices)

    sorted_slices = F.sort_array(
        F.collect_list(F.struct("position", "input_ids", "loss_mask"))
    )
    return (
        formatted_df.select(
            "conv_id", "position", F.inline(F.transform(parts, slice_turn))
        )
        .groupBy("conv_id", "part")
        .agg(
            *(
                F.flatten(sorted_slices[name]).alias(name)
                for name in ("input_ids", "loss_mask")
            )
        )
    )


def decode_turns(formatted_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Add ``role``, ``text`` and ``loss_text`` columns decoded from the token ids and loss mask."""
    sc = formatted_df.sparkSession.sparkContext
    tokenizer = sc.broadcast(codec.tokenizer)
    template = codec.template

    @F.arrow_udf("role string, text string, loss_text string")
    def decode(ids: pa.Array, masks: pa.Array) -> pa.Array:
        decode_turn = ChatCodec(tokenizer.value, template).decode_turn
        return pa.array(
            map(decode_turn, _iter_numpy_arrays(ids), _iter_numpy_arrays(masks)),
            _DECODED_TYPE,
        )

    decoded_df = formatted_df.withColumn("decoded", decode("input_ids", "loss_mask"))
    return decoded_df.select(*formatted_df.columns, "decoded.*")


def _with_sort_key(turns_df: DataFrame) -> DataFrame:
    sanitized_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    ]
    # Bound the key size, because the split points of long conversations are sent to every task.
    sort_key = """struct(turn IS NULL AS unnumbered, turn,
        left(role, 64) AS role, left(text, 64) AS text, xxhash64(role, text) AS hash)"""
    return turns_df.select("conv_id", "turn", *sanitized_cols).withColumn(
        "order", F.expr(sort_key)
    )


def _encode_turn_column(spark: SparkSession, codec: ChatCodec) -> Column:
    tokenizer = spark.sparkContext.broadcast(codec.tokenizer)
    template = codec.template

    @F.arrow_udf("input_ids array<int>, loss_mask array<boolean>, formatted string")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encode_turn = ChatCodec(tokenizer.value, template).encode_turn
        return pa.array(
            map(encode_turn, roles.to_pylist(), texts.to_pylist()), _ENCODED_TYPE
        )

    return encode("role", "text")


def _iter_numpy_arrays(list_array: pa.ListArray) -> Iterator[np.ndarray]:
    return (row.values.to_numpy(zero_copy_only=False) for row in list_array)
