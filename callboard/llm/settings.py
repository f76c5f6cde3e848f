"""Production settings shared by the queries and the pipeline."""

# Assigned to sources in round-robin order.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Window size in words for deduplication within lines. Any repeated passage of more than 50 words
# contains a selected window.
REPEAT_WORDS = 26

VOCABULARY_FILE = "byte_bpe_50k.json"
