"""Operations for preparing the text that language models are trained on."""
