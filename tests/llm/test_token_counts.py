from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from jobloom.llm.jobs import COUNTING_VOCABULARY, get_tokenizer_path
from jobloom.llm.token_counts import WordPieceCounter, Vocabulary, token_counts
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

VOCABULARIES = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=14)


def count_tokens_greedily(word: str, vocabulary: Vocabulary) -> int:
    count = 0
    while word:
        prefix_matches = [
            piece
            for piece in (vocabulary.later if count else vocabulary.first)
            if word.startswith(piece)
        ]
        if not prefix_matches:
            return 0
        word, count = word[max(map(len, prefix_matches)) :], count + 1
    return count


def collect_token_counts(
    spark, rows: list[tuple], vocabulary: Vocabulary
) -> list[tuple]:
    return [
        tuple(row[0])
        for row in create_documents_df(spark, rows)
        .select(token_counts("text", vocabulary))
        .collect()
    ]


@given(
    VOCABULARIES,
    VOCABULARIES,
    st.frozensets(st.sampled_from("abc")),
    st.lists(st.text("abc", max_size=14)),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, letters, words
):
    vocabulary = Vocabulary(initial_pieces | letters, continuation_pieces | letters)
    counter = WordPieceCounter(vocabulary)
    assert [counter.count(word) for word in words] == [
        count_tokens_greedily(word, vocabulary) for word in words
    ]


def test_failure_transition_can_emit_multiple_tokens():
    counter = WordPieceCounter(
        Vocabulary.from_word_pieces(["a", "abcdx", "##b", "##c", "##cdy", "##dz", "##"])
    )
    assert [
        counter.count(word) for word in ("abcdz", "abcdx", "abcd", "b", "##", "")
    ] == [4, 1, 0, 0, 1, 0]


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(COUNTING_VOCABULARY))
    pieces = [
        "[UNK]",
        *vocabulary.first - {""},
        *[f"▁{piece}" for piece in vocabulary.later],
    ]
    piece_to_id = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", continuing_subword_prefix="▁")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, f" {generate_text(doc_id)}\n") for doc_id in range(20)],
    ]
    encoded = [(text or "", tokenizer.encode(text or "").ids) for _, text in rows]
    assert collect_token_counts(spark, rows, vocabulary) == [
        (len(text.split()), len(ids), ids.count(0)) for text, ids in encoded
    ]


def test_counts_long_word_in_linear_time_and_handles_empty_input(spark):
    vocabulary = Vocabulary.from_word_pieces(["a", "##a", "##" + "a" * 2000 + "b"])
    assert collect_token_counts(spark, [(1, "a" * 500_000)], vocabulary) == [
        (1, 500_000, 0)
    ]
    assert collect_token_counts(spark, [], vocabulary) == []
