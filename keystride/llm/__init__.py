"""Operations that prepare training text at scale: filtering, duplicates, mixing, tokens and search."""
