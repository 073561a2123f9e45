"""Document operators for preparing language-model training text."""
