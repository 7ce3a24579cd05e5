"""Sentence encoders: text in, one vector and a token count out.

An encoder is a small picklable object; heavy resources (model sessions,
tokenizers) are loaded lazily once per Python worker and cached there.
"""

__all__ = []
