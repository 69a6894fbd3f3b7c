import pytest

from reelwise.llm import batches
