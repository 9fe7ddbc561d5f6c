"""Operators that prepare text, vectors and chats for training language models."""
