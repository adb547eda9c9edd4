"""Reading raw tables, writing and reading record and feature tables, saving models."""
