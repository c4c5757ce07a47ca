"""A stub language model for running and testing jobs without a real model."""

import re
from collections.abc import Sequence

import numpy as np

from basketflow.functions.prompts import RECOMMENDATION_TEMPLATE, RESPONSE_HEADING
from basketflow.operators.generation import GenerationRequest, Sampling
from basketflow.sources.vocabulary import Tokenizer

PURCHASE_BULLET_PATTERN = re.compile(
    r"^- (?>(?P<category>.*?) > )(?>(?P<sub_category>.*?): )(?P<description>.*) "
    r"\((?P<color>[^(\n]*), Size: (?P<sizes>[^(\n]*)\) - \$(?P<unit_price>\S+)",
    re.MULTILINE,
)
RECENCY_LOGIT = 0.5
BLOCKS = 5


class BuyAgainModel:
    """Recommends the purchases listed in the prompt, sampled with a bias towards recent ones.

    The model is not trained. Its responses are well formed and reference real products, which is all the jobs need.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def generate(
        self, requests: Sequence[GenerationRequest], sampling: Sampling
    ) -> list[list[int]]:
        responses = (self._answer(request, sampling) for request in requests)
        return [
            [*self.tokenizer.encode(response), self.tokenizer.end_id]
            for response in responses
        ]

    def _answer(self, request: GenerationRequest, sampling: Sampling) -> str:
        rng = np.random.default_rng(request.seed)
        purchases = [
            match.groupdict()
            for match in PURCHASE_BULLET_PATTERN.finditer(request.prompt)
        ]
        response = RESPONSE_HEADING
        for rank in range(1, min(BLOCKS, len(purchases)) + 1):
            purchase = purchases.pop(
                sampling.draw(RECENCY_LOGIT * np.arange(len(purchases)), rng)
            )
            response += RECOMMENDATION_TEMPLATE.format(
                rank=rank, in_color="", **purchase
            )
        return response
