from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tallyward.llm.piece_models import load_piece_model
from tallyward.llm.token_counts import (
    WORD_PATTERN,
    LongestMatchAutomaton,
    WordPieces,
    count_tokens,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    to_sorted_tuples,
)

PIECES = st.frozensets(st.text("abc", min_size=1, max_size=4), max_size=14)


def count_greedy_tokens(word: str, vocabulary: WordPieces) -> int:
    pieces, n_tokens = vocabulary.initial, 0
    while word:
        match_length = max(
            (len(piece) for piece in pieces if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        word, pieces, n_tokens = (
            word[match_length:],
            vocabulary.continuing,
            n_tokens + 1,
        )
    return n_tokens


@settings(deadline=None, max_examples=500)
@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=12)))
def test_automaton_counts_match_greedy_tokenization(initial, continuing, words):
    vocabulary = WordPieces(initial, continuing)
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        count_greedy_tokens(word, vocabulary) for word in words
    ]


def test_failure_link_can_emit_multiple_tokens():
    vocabulary = WordPieces.from_tokens(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    counts = map(
        LongestMatchAutomaton(vocabulary).count,
        ["abcdz", "abcdx", "abcdy", "abcd", "b"],
    )
    assert list(counts) == [4, 1, 3, 0, 0]


def test_edge_case_counts_match_reference_wordpiece(spark):
    vocabulary = WordPieces.from_piece_model(load_piece_model())
    tokens = [
        "[UNK]",
        *vocabulary.initial,
        *(f"@@@{piece}" for piece in vocabulary.continuing),
    ]
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    reference = WordPiece(
        token_to_id, continuing_subword_prefix="@@@", max_input_chars_per_word=1000
    )
    extra_rows = [(10, "Don't stop—ever! 梦 𝄞 a𓀀b snake_case"), (11, "supercali" * 100)]
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows:
        words = WORD_PATTERN.findall(text or "")
        token_ids = [piece.id for word in words for piece in reference.tokenize(word)]
        expected.append((doc_id, len(words), len(token_ids), token_ids.count(0)))
    docs_df = make_edge_case_documents(spark).unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    counts_df = count_tokens(docs_df, vocabulary).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)
    assert expected[-2][1::2] == (13, 2)
