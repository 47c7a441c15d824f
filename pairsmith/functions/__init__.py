"""Column expressions: text, prompts, model responses, ratings, TSV syntax and page markup."""
