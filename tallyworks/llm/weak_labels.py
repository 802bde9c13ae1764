"""A weak supervision label model that estimates the reliability of overlapping labellers without ground truth.

Implements Dawid and Skene (1979). Given the true class, each labeller has its own probabilities of voting bad,
abstaining or voting good. Expectation-maximisation (EM) fits these probabilities to the observed votes.
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.logistic import sigmoid

BAD, ABSTAIN, GOOD = 0, 1, 2
MAX_STEPS = 200
TOLERANCE = 1e-7
# Pseudo-counts for each labeller's votes on bad and good documents. They break the symmetry between the classes
# and regularise the model when the corpus is tiny or has only one class.
VOTE_PRIOR_COUNTS = np.array([[10.0, 6.0, 4.0], [0.1, 6.0, 13.9]])
CLASS_PRIOR_COUNTS = np.array([1.0, 3.0])


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters for the classes c = 0 (bad) and c = 1 (good).

    `class_shares[c]` is the class prior, and `vote_chances[labeller, c, vote]` is that labeller's P(vote | c).
    """

    class_shares: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM, given distinct vote patterns (one column per labeller) and their document counts."""
        model = cls._maximised(votes, np.zeros((len(votes), 2)))
        p_good = model.posterior(votes)
        for _ in range(MAX_STEPS):
            model = cls._maximised(
                votes, np.column_stack([1 - p_good, p_good]) * counts[:, None]
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of votes."""
        log_likelihood_ratios = np.log(
            self.vote_chances[:, 1] / self.vote_chances[:, 0]
        )
        prior_log_odds = np.log(self.class_shares[1] / self.class_shares[0])
        return sigmoid(
            prior_log_odds
            + log_likelihood_ratios[np.arange(len(log_likelihood_ratios)), votes].sum(
                axis=1
            )
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_probs = self.vote_chances * self.class_shares[:, None]
        return (joint_probs[:, 0, BAD] + joint_probs[:, 1, GOOD]) / joint_probs[
            :, :, [BAD, GOOD]
        ].sum(axis=(1, 2))

    @classmethod
    def _maximised(cls, votes: np.ndarray, expected_counts: np.ndarray) -> "LabelModel":
        vote_counts = (
            np.einsum("plv,pc->lcv", np.eye(3)[votes], expected_counts)
            + VOTE_PRIOR_COUNTS
        )
        # Abstention mostly indicates a short text. Tie its probability across classes, or EM would cluster by length.
        abstain_probs = (
            vote_counts[:, :, ABSTAIN].sum(axis=1) / vote_counts.sum(axis=(1, 2))
        )[:, None]
        vote_counts[:, :, ABSTAIN] = 0
        vote_probs = (
            vote_counts
            / vote_counts.sum(axis=2, keepdims=True)
            * (1 - abstain_probs[:, None])
        )
        vote_probs[:, :, ABSTAIN] = abstain_probs
        class_counts = expected_counts.sum(axis=0) + CLASS_PRIOR_COUNTS
        return cls(class_counts / class_counts.sum(), vote_probs)
