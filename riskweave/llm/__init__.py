"""Training-text preparation: filters, extraction, tokenisation, de-duplication and decontamination."""
