"""The shop's data operations as DataFrame functions, one module per domain."""
