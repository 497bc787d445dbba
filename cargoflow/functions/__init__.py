"""Column-level expressions: vocabularies, text normalisation, lenient parsing, classifiers."""
