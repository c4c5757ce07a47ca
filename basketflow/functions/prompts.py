"""Templates and formatters for instructions, responses and model prompts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, lit, try_divide, when

from basketflow.functions.text import MISSING_TEXT, fill_template, strip

# Models are fine-tuned on these exact templates, so any change requires fine-tuning again.
INSTRUCTION_TEMPLATE = """Customer Profile:
- Gender: {gender}
- Age: {age} years ({age_group})
- Location: {city}, {country}
- Total Orders: {total_orders}
- Total Spending: ${total_spending}
- Average Order Value: ${avg_order_value}
- Favorite Category: {favorite_category}
- Preferred Subcategories: {top_subcategories}
- Favorite Colors: {favorite_colors}
- Preferred Sizes: {favorite_sizes}

Recent Purchase History:
{purchases}
Based on this customer's profile and shopping history, suggest 5 personalized product recommendations:"""
PURCHASE_TEMPLATE = "- {category} > {sub_category}: {description} ({color}, Size: {size}) - ${unit_price}\n"
RESPONSE_HEADING = "Recommended Products:"
RECOMMENDATION_TEMPLATE = """

{rank}. {category} - {sub_category}
   Description: {description}
   Color: {color}, Available Sizes: {sizes}
   Price: ${unit_price}
   Why: Matches your preference for {category} items{in_color}"""
PROMPT_TEMPLATE = "### Instruction:\n{instruction}\n\n### Response:\n"
RESPONSE_MARKER = "### Response:"


def format_purchase_bullet() -> Column:
    """Format a purchase line with product details as a bullet in the instruction's purchase history."""
    return fill_template(PURCHASE_TEMPLATE)


def format_instruction(bullets: Column) -> Column:
    """Build the instruction from a profile row and its array of purchase bullets.

    The average order value uses decimal division and is rounded half away from zero, so the text is deterministic.
    """
    avg_order_value = F.round(try_divide("total_spending", "total_orders"), 2)
    return fill_template(
        INSTRUCTION_TEMPLATE,
        avg_order_value=avg_order_value,
        purchases=array_join(bullets, ""),
    )


def format_recommendation_block(rank: Column) -> Column:
    """Format a purchase line with product details as a numbered recommendation block."""
    color = col("color")
    color_suffix = when(color != MISSING_TEXT, concat(lit(" in "), color)).otherwise("")
    return fill_template(RECOMMENDATION_TEMPLATE, rank=rank, in_color=color_suffix)


def format_response(blocks: Column) -> Column:
    """Build the response from an array of recommendation blocks."""
    return strip(concat(lit(RESPONSE_HEADING), array_join(blocks, "")))


def prompt(instruction_text: Column) -> Column:
    """Wrap an instruction in the prompt template. Return null if the instruction is null."""
    prefix, suffix = PROMPT_TEMPLATE.split("{instruction}")
    return concat(lit(prefix), instruction_text, lit(suffix))


def training_text(
    instruction_text: Column, response_text: Column, eos_token: str
) -> Column:
    """Concatenate the prompt, response and EOS token. Return null if either text is null."""
    return concat(prompt(instruction_text), response_text, lit(eos_token))
