"""Batch jobs that use a caller-supplied language model to generate SQL, answers, descriptions and intents."""
