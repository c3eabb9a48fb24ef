"""Training-data operations over text corpora: cleaning, deduplication, search, mixing and tokenised output."""
