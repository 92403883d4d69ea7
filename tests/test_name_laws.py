"""Laws of name normalisation, checked on generated names."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.functions.names import normalise_name_text

LETTERS = "abcdefghijklmnopqrstuvwxyzáéíóúñüçãõ"
words = st.text(alphabet=LETTERS, min_size=1, max_size=8)
names = st.lists(words, min_size=1, max_size=4).map(" ".join)


@settings(max_examples=200, deadline=None)
@given(names)
def test_case_spacing_and_accents_do_not_matter(name):
    key = normalise_name_text(name)
    assert normalise_name_text(name.upper()) == key
    assert normalise_name_text("  " + name.replace(" ", "   ") + " ") == key
    bare = "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))
    assert normalise_name_text(bare) == key
    assert normalise_name_text(unicodedata.normalize("NFD", name)) == key


@settings(max_examples=200, deadline=None)
@given(names)
def test_mis_decoded_text_is_repaired(name):
    misread = name.encode("utf-8").decode("latin-1")
    assert normalise_name_text(misread) == normalise_name_text(name)
