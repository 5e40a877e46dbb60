from creditweir.cli import discover_commands, main
from creditweir.llm import queries

if __name__ == "__main__":
    main(commands=discover_commands([queries]))
