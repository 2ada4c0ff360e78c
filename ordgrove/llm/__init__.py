"""Operations for preparing training text: filtering, de-duplication, tokenising, formatting, packing."""
