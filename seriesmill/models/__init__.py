"""Statistical models fitted per series or across the whole store."""
