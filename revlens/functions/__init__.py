"""Column functions: each takes and returns a Spark ``Column``."""

from revlens.functions.labels import polarity, signed_count, thousands_label
from revlens.functions.names import decode_name, tag_from_file_name, tag_from_path
from revlens.functions.rating import parse_rating
from revlens.functions.text import clean_text, is_valid_ngram, ngrams, remove_stop_words, tokenize, words

__all__ = [
    "clean_text",
    "decode_name",
    "is_valid_ngram",
    "ngrams",
    "parse_rating",
    "polarity",
    "remove_stop_words",
    "signed_count",
    "tag_from_file_name",
    "tag_from_path",
    "thousands_label",
    "tokenize",
    "words",
]
