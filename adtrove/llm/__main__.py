from adtrove.cli import main
from adtrove.llm.commands import build_parser

if __name__ == "__main__":
    main(parser=build_parser())
